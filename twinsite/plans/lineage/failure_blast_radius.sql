-- The jobs downstream of each broken run, and those among them without a validation for its date.
WITH RECURSIVE walk AS (
    SELECT job_id, job_id AS reached, upstream_job_id AS next_job, 0 AS hops, [job_id] AS visited FROM job_configs
    UNION ALL
    SELECT w.job_id, j.job_id, j.upstream_job_id, w.hops + 1, list_append(w.visited, j.job_id)
    FROM walk w JOIN job_configs j ON j.job_id = w.next_job
    WHERE NOT list_contains(w.visited, j.job_id)
), downstream AS (
    SELECT next_job AS job_id, walk.job_id AS follower, min(hops) + 1 AS hops
    FROM walk WHERE next_job <> walk.job_id GROUP BY 1, 2
), broken AS (
    SELECT DISTINCT job_id, logical_date FROM run_ledger WHERE task IN ('preflight', 'write', 'validate')
    QUALIFY row_number() OVER (PARTITION BY job_id, logical_date, task ORDER BY ts DESC, event_id DESC) = 1
        AND state = 'failed'
), validated AS (
    SELECT DISTINCT job_id AS follower, logical_date, true AS served
    FROM run_ledger WHERE task = 'validate' AND state = 'success'
)
SELECT job_id, logical_date, count(follower) AS downstream_jobs, count(follower) - count(served) AS blocked_jobs,
       coalesce(max(hops), 0) AS max_hops
FROM broken LEFT JOIN downstream USING (job_id) LEFT JOIN validated USING (follower, logical_date)
GROUP BY job_id, logical_date
