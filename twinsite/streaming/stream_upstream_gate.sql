-- Each request decided by the upstream state at its time if that is final, else by the next final one in ten
-- minutes.
WITH paired AS (
    SELECT DISTINCT request_id, requested_at, ts, event_id, state
    FROM sync_requests r JOIN job_configs j USING (job_id)
    JOIN run_ledger e ON e.job_id = j.upstream_job_id AND e.logical_date = r.logical_date AND e.task = 'validate'
), candidates AS (
    SELECT * FROM paired WHERE ts <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts DESC, event_id DESC) = 1
    UNION ALL
    SELECT * FROM paired WHERE ts > requested_at AND ts <= requested_at + INTERVAL 600 SECOND
), deciding AS (
    SELECT request_id, ts, event_id, state FROM candidates WHERE state IN ('success', 'failed', 'skipped')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, event_id) = 1
)
SELECT request_id,
       CASE WHEN state IS NULL THEN 'timeout' WHEN state = 'success' THEN 'proceed' ELSE 'fail' END AS decision,
       event_id,
       CASE WHEN state IS NULL THEN requested_at + INTERVAL 600 SECOND ELSE greatest(ts, requested_at) END AS decided_at
FROM sync_requests LEFT JOIN deciding USING (request_id)
