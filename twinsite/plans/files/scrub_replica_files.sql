-- The files that were not rewritten since their last recorded checksum, but no longer prove to be the same.
WITH records AS (
    SELECT *, list_filter(string_split(path, '/'), lambda segment: segment <> '') AS segments
    FROM validated_files WHERE checksum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, segments ORDER BY validated_at DESC, record_id DESC) = 1
)
SELECT file.entry_id, file.site_id, file.path,
       CASE WHEN file.size_bytes <> record.size_bytes THEN 'resized'
            WHEN present.entry_id IS NULL THEN 'unchecked'
            WHEN present.checksum IS NULL THEN 'unreadable'
            WHEN lower(present.checksum) <> lower(record.checksum) THEN 'corrupt' END AS finding,
       record_id, validated_at
FROM file_listing file
JOIN records record ON record.site_id = file.site_id AND record.modified_at = file.modified_at
    AND segments = list_filter(string_split(file.path, '/'), lambda segment: segment <> '')
LEFT JOIN file_checksums present ON present.entry_id = file.entry_id
WHERE NOT is_dir AND finding IS NOT NULL
