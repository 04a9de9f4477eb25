-- Old files that are leftovers of a write, or lie under no job's location.
WITH locations AS (
    SELECT job_id, kind, side, site_id,
           CASE WHEN site_id IS NOT NULL
                THEN nullif(rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/'), '') END AS path
    FROM (SELECT job_id, kind, 'source' AS side, source_site_id AS site_id, source_path AS path FROM job_configs
          UNION ALL
          SELECT job_id, kind, 'target', target_site_id, target_path FROM job_configs)
), files AS (
    SELECT *, regexp_replace('/' || path || '/', '/+', '/', 'g') AS slashed
    FROM file_listing WHERE NOT is_dir AND modified_at < TIMESTAMP '2025-06-13 00:00:00'
)
SELECT entry_id, site_id, path, size_bytes,
       CASE WHEN contains(slashed, '/_temporary/') THEN 'temporary' ELSE 'unowned' END AS reason
FROM files f
WHERE contains(slashed, '/_temporary/')
   OR NOT EXISTS (FROM locations l WHERE l.site_id = f.site_id AND starts_with(f.slashed, l.path || '/'))
