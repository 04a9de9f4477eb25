-- Files and footer rows of each sync's source and target.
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
), totals AS (
    SELECT job_id, side, count(*) FILTER (is_data) AS files,
           CAST(coalesce(sum(footer_rows) FILTER (is_data), 0) AS BIGINT) AS row_count,
           count(*) FILTER (is_data AND footer_rows IS NULL) AS unreadable, max(modified_at) FILTER (is_data) AS newest
    FROM found WHERE path IS NOT NULL GROUP BY job_id, side
)
SELECT s.job_id, s.files AS source_files, t.files AS target_files,
       s.row_count AS source_rows, t.row_count AS target_rows, s.unreadable + t.unreadable AS unreadable_files,
       CASE WHEN s.files = 0 THEN 'no_source' WHEN t.files = 0 THEN 'no_target'
            WHEN unreadable_files > 0 THEN 'unreadable' WHEN s.row_count <> t.row_count THEN 'count_differs'
            WHEN s.newest > t.newest THEN 'stale' ELSE 'ok' END AS verdict
FROM totals s JOIN totals t ON t.job_id = s.job_id AND s.side = 'source' AND t.side = 'target'
