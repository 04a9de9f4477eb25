-- Each series of failures of a sync job, up to its next successful validation.
WITH turns AS (
    SELECT DISTINCT event_id, job_id, task, ts, state = 'failed' AS bad
    FROM run_ledger JOIN job_configs USING (job_id)
    WHERE kind = 'sync' AND (state = 'failed' OR (task = 'validate' AND state = 'success'))
), numbered AS (
    SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY job_id ORDER BY ts DESC, event_id DESC) AS good_from_here
    FROM turns
)
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, job_id, min(ts) AS started_at,
       first(task ORDER BY ts, event_id) AS first_task, count(*) FILTER (bad) AS failures,
       min(ts) FILTER (NOT bad) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
FROM numbered GROUP BY job_id, good_from_here HAVING failures > 0
