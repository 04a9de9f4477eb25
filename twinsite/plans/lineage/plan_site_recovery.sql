-- Each stored dataset with the newest readable copy of the same origin at another site.
WITH RECURSIVE jobs AS (
    SELECT kind,
           if(kind = 'sync' AND source_site_id IS NOT NULL AND trim(source_path, '/') <> '',
              {site_id: source_site_id, path: rtrim(regexp_replace('/' || source_path, '/+', '/', 'g'), '/')},
              NULL) AS source,
           if(target_site_id IS NOT NULL AND trim(target_path, '/') <> '',
              {site_id: target_site_id, path: rtrim(regexp_replace('/' || target_path, '/+', '/', 'g'), '/')},
              NULL) AS target
    FROM job_configs
), places AS (
    SELECT source AS place FROM jobs WHERE source IS NOT NULL UNION SELECT target FROM jobs WHERE target IS NOT NULL
), copies AS (
    SELECT target, min(source) AS source FROM jobs
    WHERE target IS NOT NULL AND (kind <> 'sync' OR source <> target)
    GROUP BY target HAVING bool_and(kind = 'sync') AND count(DISTINCT source) = 1
), descent AS (
    SELECT place, place AS origin FROM places ANTI JOIN copies ON target = place
    UNION ALL
    SELECT target, origin FROM descent JOIN copies ON source = place
), grouped AS (
    SELECT places.place.site_id, places.place.path, coalesce(origin, place) AS origin
    FROM places LEFT JOIN descent USING (place)
), files AS (
    SELECT * REPLACE (rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/') AS path)
    FROM file_listing WHERE NOT is_dir
), held AS (
    SELECT g.site_id, g.path, g.origin, max(modified_at) AS newest_at, count(footer_rows) = count(*) AS readable,
           CAST(coalesce(sum(footer_rows), 0) AS BIGINT) AS row_count,
           CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
    FROM grouped g JOIN files f ON f.site_id = g.site_id AND starts_with(f.path || '/', g.path || '/')
    WHERE NOT regexp_matches(substr(f.path, length(g.path) + 1), '/[_.]')
    GROUP BY g.site_id, g.path, g.origin
)
SELECT own.site_id, own.path, own.row_count, own.newest_at,
       spare.site_id AS spare_site_id, spare.path AS spare_path, spare.row_count AS spare_rows,
       spare.bytes AS spare_bytes, spare.newest_at AS spare_newest_at
FROM held own
LEFT JOIN (FROM held WHERE readable) spare ON spare.origin = own.origin AND spare.site_id <> own.site_id
    AND (spare.row_count > 0 OR own.row_count = 0 AND own.readable)
QUALIFY row_number() OVER (
    PARTITION BY own.site_id, own.path
    ORDER BY spare.row_count > 0 DESC, spare.newest_at DESC, spare.site_id DESC, spare.path DESC
) = 1
