-- What each sync would find at its two locations, and what it would do.
WITH locations AS (
    SELECT job_id, kind, side, site_id,
           CASE WHEN site_id IS NOT NULL
                THEN nullif(rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/'), '') END AS path
    FROM (SELECT job_id, kind, 'source' AS side, source_site_id AS site_id, source_path AS path FROM job_configs
          UNION ALL
          SELECT job_id, kind, 'target', target_site_id, target_path FROM job_configs)
), entries AS (
    SELECT * REPLACE (rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/') AS path) FROM file_listing
), found AS (
    SELECT l.*, e.entry_id, e.size_bytes, e.modified_at, e.footer_rows, e.footer_columns,
           NOT e.is_dir AND NOT regexp_matches(substr(e.path, length(l.path) + 1), '/[_.]') AS is_data
    FROM locations l LEFT JOIN entries e ON e.site_id = l.site_id AND starts_with(e.path || '/', l.path || '/')
    WHERE l.kind = 'sync'
), statuses AS (
    SELECT job_id, side, site_id, path,
           CASE WHEN path IS NULL THEN 'unset' WHEN bool_or(is_data) THEN 'present'
                WHEN count(entry_id) > 0 THEN 'empty' ELSE 'missing' END AS status
    FROM found GROUP BY job_id, side, site_id, path
)
SELECT s.job_id, s.status AS source_status, t.status AS target_status,
       CASE WHEN s.status <> 'present' OR t.status = 'unset' THEN 'refused'
            WHEN s.site_id = t.site_id
                 AND (starts_with(s.path || '/', t.path || '/') OR starts_with(t.path || '/', s.path || '/'))
                 THEN 'refused'
            WHEN t.status = 'missing' THEN 'new' ELSE 'overwrite' END AS action
FROM statuses s JOIN statuses t ON t.job_id = s.job_id AND s.side = 'source' AND t.side = 'target'
