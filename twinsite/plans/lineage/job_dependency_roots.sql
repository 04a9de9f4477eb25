-- Where each job's walk along its upstream jobs ends.
WITH RECURSIVE walk AS (
    SELECT job_id, job_id AS reached, upstream_job_id AS next_job, 0 AS hops, [job_id] AS visited FROM job_configs
    UNION ALL
    SELECT w.job_id, j.job_id, j.upstream_job_id, w.hops + 1, list_append(w.visited, j.job_id)
    FROM walk w JOIN job_configs j ON j.job_id = w.next_job
    WHERE NOT list_contains(w.visited, j.job_id)
)
SELECT job_id,
       CASE WHEN next_job IS NULL THEN 'rooted' WHEN next_job = job_id THEN 'in_cycle'
            WHEN list_contains(visited, next_job) THEN 'behind_cycle' ELSE 'broken' END AS status,
       CASE WHEN status IN ('rooted', 'broken') THEN reached END AS root_job_id,
       CASE WHEN status IN ('rooted', 'broken') THEN hops END AS depth
FROM walk QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY hops DESC) = 1
