-- The first task of each run whose latest state is not success.
WITH runs AS (
    SELECT job_id, logical_date, max(attempt) + 1 AS next_attempt, max(ts) AS last_event_at FROM run_ledger GROUP BY ALL
), tasks AS (
    SELECT runs.*, kind,
           unnest(['wait_upstream', 'preflight', 'write', 'validate']) AS task, unnest([1, 2, 3, 4]) AS place
    FROM runs JOIN job_configs USING (job_id)
), states AS (
    SELECT job_id, logical_date, task, state FROM run_ledger
    QUALIFY row_number() OVER (PARTITION BY job_id, logical_date, task ORDER BY ts DESC, event_id DESC) = 1
)
SELECT job_id, logical_date, task AS resume_task, state, next_attempt, last_event_at
FROM tasks LEFT JOIN states USING (job_id, logical_date, task)
WHERE (kind = 'sync' OR place > 1) AND state IS DISTINCT FROM 'success'
QUALIFY row_number() OVER (PARTITION BY job_id, logical_date ORDER BY place) = 1
