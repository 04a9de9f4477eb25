-- Writes of syncs that overlap a write of their upstream job.
WITH writes AS (
    SELECT job_id, logical_date, attempt,
           min(ts) FILTER (state = 'running') AS started_at,
           max(ts) FILTER (state IN ('success', 'failed')) AS ended_at
    FROM run_ledger WHERE task = 'write'
    GROUP BY ALL HAVING started_at < ended_at
)
SELECT c.job_id, c.logical_date, c.attempt,
       u.job_id AS upstream_job_id, u.logical_date AS upstream_date, u.attempt AS upstream_attempt,
       (epoch_us(least(c.ended_at, u.ended_at)) - epoch_us(greatest(c.started_at, u.started_at))) / 1e6
           AS overlap_seconds
FROM writes c JOIN job_configs j ON j.job_id = c.job_id AND j.kind = 'sync'
JOIN writes u ON u.job_id = j.upstream_job_id AND u.job_id <> c.job_id
WHERE c.started_at < u.ended_at AND u.started_at < c.ended_at
