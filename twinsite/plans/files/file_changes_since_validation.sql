-- The data files created, modified, moved or deleted since they were validated.
WITH before AS (
    SELECT site_id, rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/') AS file, lower(checksum) AS old_sum, record_id
    FROM validated_files
    QUALIFY row_number() OVER (PARTITION BY site_id, file ORDER BY validated_at DESC, record_id DESC) = 1
), present AS (
    SELECT site_id, rtrim(regexp_replace('/' || path, '/+', '/', 'g'), '/') AS file, lower(checksum) AS new_sum,
           entry_id, size_bytes
    FROM file_listing LEFT JOIN file_checksums USING (entry_id) WHERE NOT is_dir
    QUALIFY row_number() OVER (PARTITION BY site_id, file ORDER BY entry_id DESC) = 1
), changed AS (
    SELECT site_id, file, size_bytes,
           CASE WHEN record_id IS NULL THEN 'created' WHEN entry_id IS NULL THEN 'deleted' ELSE 'modified' END AS kind,
           if(kind = 'modified', NULL, coalesce(old_sum, new_sum)) AS content
    FROM before FULL JOIN present USING (site_id, file)
    WHERE file <> '' AND NOT regexp_matches(file, '/[_.]') AND NOT coalesce(old_sum = new_sum, false)
), matched AS (
    SELECT *, content IS NOT NULL AND count(*) OVER alike = 2 AND count(DISTINCT kind) OVER alike = 2 AS moved,
           max(if(kind = 'deleted', file, NULL)) OVER alike AS former
    FROM changed WINDOW alike AS (PARTITION BY site_id, content)
)
SELECT site_id, file AS path, if(moved, 'moved', kind) AS change, if(moved, former, NULL) AS old_path,
       if(moved OR kind = 'deleted', 0, size_bytes) AS bytes_to_copy
FROM matched WHERE NOT (moved AND kind = 'deleted')
