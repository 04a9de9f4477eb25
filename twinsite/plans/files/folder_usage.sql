-- Totals of the files under every folder, at any depth.
WITH files AS (
    SELECT *, list_filter(string_split(path, '/'), lambda segment: segment <> '') AS segments
    FROM file_listing WHERE NOT is_dir
), placed AS (
    SELECT *, CAST(unnest(range(greatest(len(segments), 1))) AS INTEGER) AS depth FROM files
)
SELECT site_id, concat('/', array_to_string(segments[1:depth], '/')) AS folder, depth, count(*) AS file_count,
       CAST(sum(coalesce(size_bytes, 0)) AS BIGINT) AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_files, max(modified_at) AS newest_at
FROM placed GROUP BY site_id, folder, depth
