-- The URIs of every sync, and the first thing that is wrong with them.
WITH resolved AS (
    SELECT job_id, '/' || source_path || '/' || target_path || '/' AS typed,
           rtrim(s.base_uri, '/') || nullif(rtrim(regexp_replace('/' || source_path, '/+', '/', 'g'), '/'), '')
               AS source_uri,
           rtrim(t.base_uri, '/') || nullif(rtrim(regexp_replace('/' || target_path, '/+', '/', 'g'), '/'), '')
               AS target_uri
    FROM job_configs LEFT JOIN sites s ON s.site_id = source_site_id LEFT JOIN sites t ON t.site_id = target_site_id
    WHERE kind = 'sync'
)
SELECT job_id, source_uri, target_uri,
       CASE WHEN source_uri IS NULL OR target_uri IS NULL THEN 'missing_setting'
            WHEN translate(typed, '*?[{', '') <> typed THEN 'pattern'
            WHEN contains(typed, '/./') OR contains(typed, '/../') THEN 'relative_segment'
            WHEN source_uri = target_uri THEN 'same_path'
            WHEN starts_with(target_uri, source_uri || '/') THEN 'target_inside_source'
            WHEN starts_with(source_uri, target_uri || '/') THEN 'source_inside_target'
            ELSE 'ok' END AS verdict
FROM resolved
