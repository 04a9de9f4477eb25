-- Pairs of jobs with the same or nested targets.
WITH targets AS (
    SELECT job_id, target_site_id AS site_id, rtrim(regexp_replace('/' || target_path, '/+', '/', 'g'), '/') AS path
    FROM job_configs WHERE path <> ''
)
SELECT o.job_id AS outer_job_id, i.job_id AS inner_job_id, o.site_id, o.path AS outer_path,
       CASE WHEN o.path = i.path THEN 'same' ELSE 'nested' END AS relation
FROM targets o JOIN targets i ON i.site_id = o.site_id
WHERE (o.path = i.path AND o.job_id < i.job_id) OR starts_with(i.path, o.path || '/')
