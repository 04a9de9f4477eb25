-- Each sync's logged count against its upstream job's for the same date.
WITH logged AS (
    SELECT job_id, logical_date, record_count FROM run_ledger WHERE task = 'write' AND state = 'success'
    QUALIFY row_number() OVER (PARTITION BY job_id, logical_date ORDER BY ts DESC, event_id DESC) = 1
)
SELECT t.job_id, t.logical_date, s.record_count AS source_count, t.record_count AS target_count,
       CASE WHEN source_count IS NULL OR target_count IS NULL THEN 'unknown'
            WHEN source_count = target_count THEN 'equal'
            WHEN target_count < source_count THEN 'short' ELSE 'surplus' END AS verdict
FROM logged t JOIN job_configs j ON j.job_id = t.job_id AND j.kind = 'sync'
LEFT JOIN logged s ON s.job_id = j.upstream_job_id AND s.logical_date = t.logical_date
