-- The task attempts that did not end within an hour of their start.
WITH timed AS (
    SELECT *, min(ts) FILTER (state = 'running') OVER (PARTITION BY job_id, logical_date, task, attempt) AS started_at
    FROM run_ledger
)
SELECT job_id, logical_date, task, attempt, started_at,
       min(ts) FILTER (ts >= started_at AND state IN ('success', 'failed', 'skipped')) AS ended_at
FROM timed GROUP BY job_id, logical_date, task, attempt, started_at
HAVING coalesce(ended_at, (SELECT max(ts) FROM run_ledger)) > started_at + INTERVAL 3600 SECOND
