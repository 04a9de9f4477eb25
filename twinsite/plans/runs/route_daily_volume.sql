-- The copies, rows and seconds of writing between each pair of sites on each day.
WITH writes AS (
    SELECT job_id, min(ts) FILTER (state = 'running') AS started_at,
           max(ts) FILTER (state IN ('success', 'failed')) AS ended_at,
           count(*) FILTER (state = 'success') > 0 AS succeeded, max(record_count) AS record_count
    FROM run_ledger WHERE task = 'write' GROUP BY job_id, logical_date, attempt
)
SELECT source_site_id, target_site_id, CAST(coalesce(started_at, ended_at) AS DATE) AS copy_date,
       count(*) AS copies, count(ended_at) FILTER (NOT succeeded) AS failed_copies,
       count(*) - count(ended_at) AS unfinished_copies,
       CAST(coalesce(sum(record_count) FILTER (succeeded AND record_count > 0), 0) AS BIGINT) AS copied_rows,
       sum(greatest(epoch_us(ended_at) - epoch_us(started_at), 0)) / 1e6 AS busy_seconds
FROM writes JOIN job_configs USING (job_id)
WHERE kind = 'sync' AND copy_date IS NOT NULL AND source_site_id IS NOT NULL AND target_site_id IS NOT NULL
GROUP BY ALL
