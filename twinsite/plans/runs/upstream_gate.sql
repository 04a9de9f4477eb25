-- The decision on each request, from its upstream job's latest validation state at 2025-06-13 10:11.
WITH states AS (
    SELECT job_id AS upstream_job_id, logical_date, state FROM run_ledger
    WHERE task = 'validate' AND ts <= TIMESTAMP '2025-06-13 10:11:00'
    QUALIFY row_number() OVER (PARTITION BY job_id, logical_date ORDER BY ts DESC, event_id DESC) = 1
)
SELECT request_id, job_id, logical_date, upstream_job_id, state,
       CASE WHEN state = 'success' THEN 'proceed' WHEN state IN ('failed', 'skipped') THEN 'fail'
            WHEN requested_at + INTERVAL 600 SECOND <= TIMESTAMP '2025-06-13 10:11:00' THEN 'fail'
            ELSE 'wait' END AS decision
FROM sync_requests LEFT JOIN job_configs USING (job_id) LEFT JOIN states USING (upstream_job_id, logical_date)
WHERE requested_at <= TIMESTAMP '2025-06-13 10:11:00'
