-- Each location with the group of all that syncs link it to.
WITH RECURSIVE locations AS (
    SELECT job_id, kind, side, site_id,
           CASE WHEN site_id IS NOT NULL
                THEN nullif(rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/'), '') END AS path
    FROM (SELECT job_id, kind, 'source' AS side, source_site_id AS site_id, source_path AS path FROM job_configs
          UNION ALL
          SELECT job_id, kind, 'target', target_site_id, target_path FROM job_configs)
), named AS (
    SELECT * FROM locations WHERE path IS NOT NULL AND (side = 'target' OR kind = 'sync')
), reach AS (
    SELECT site_id, path, job_id FROM named
    UNION
    SELECT far.site_id, far.path, reach.job_id
    FROM reach JOIN named near USING (site_id, path) JOIN named far ON far.job_id = near.job_id
), grouped AS (
    SELECT site_id, path, min(job_id) AS group_id FROM reach GROUP BY ALL
)
SELECT *, count(*) OVER members AS locations, count(DISTINCT site_id) OVER members AS site_count,
       site_count = 1 AS single_site
FROM grouped
WINDOW members AS (PARTITION BY group_id)
