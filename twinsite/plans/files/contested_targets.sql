-- Each job whose target other jobs write too, with the number of those jobs and the least of them.
WITH targets AS (
    SELECT job_id, target_site_id AS site_id, rtrim(regexp_replace('/' || target_path, '/+', '/', 'g'), '/') AS path
    FROM job_configs WHERE path <> ''
)
SELECT own.job_id, own.site_id, own.path,
       count(*) FILTER (other.path = own.path) AS same_jobs,
       count(*) FILTER (starts_with(own.path, other.path || '/')) AS outer_jobs,
       count(*) FILTER (starts_with(other.path, own.path || '/')) AS inner_jobs,
       min(other.job_id) FILTER (
           starts_with(own.path || '/', other.path || '/') OR starts_with(other.path, own.path || '/')
       ) AS least_rival_job_id
FROM targets own JOIN targets other ON other.site_id = own.site_id AND other.job_id <> own.job_id
GROUP BY own.job_id, own.site_id, own.path
HAVING same_jobs + outer_jobs + inner_jobs > 0
