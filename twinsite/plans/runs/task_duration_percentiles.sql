-- Nearest-rank percentiles of the durations of successful task attempts.
WITH durations AS (
    SELECT job_id, task,
           (epoch_us(max(ts) FILTER (state = 'success'))
            - epoch_us(min(ts) FILTER (state = 'running'))) / 1e6 AS seconds
    FROM run_ledger GROUP BY job_id, logical_date, task, attempt HAVING seconds >= 0
), grouped AS (
    SELECT target_site_id, kind, task, count(*) AS attempts, list(seconds ORDER BY seconds) AS ascending
    FROM durations JOIN job_configs USING (job_id) WHERE target_site_id IS NOT NULL GROUP BY ALL
)
SELECT target_site_id, kind, task, attempts, ascending[(50 * attempts + 99) // 100] AS p50_seconds,
       ascending[(95 * attempts + 99) // 100] AS p95_seconds, ascending[attempts] AS max_seconds
FROM grouped
