-- Counts and extremes of every transaction column at both sites.
WITH sides AS (
    SELECT *, 'source' AS side FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 'target' AS side FROM replica_transactions
), cells AS (
    SELECT side, 'transaction_id' AS column_name, transaction_id AS text, CAST(NULL AS DOUBLE) AS number FROM sides
    UNION ALL SELECT side, 'account_number', account_number, NULL FROM sides
    UNION ALL SELECT side, 'transaction_type', transaction_type, NULL FROM sides
    UNION ALL SELECT side, 'amount', NULL, amount FROM sides
    UNION ALL SELECT side, 'transaction_timestamp', transaction_timestamp, NULL FROM sides
), counted AS (
    SELECT side, column_name, text, number, text IS NULL AND number IS NULL AS is_null, count(*) AS n
    FROM cells GROUP BY ALL
), wanted AS (
    SELECT side, unnest(['transaction_id', 'account_number', 'transaction_type', 'amount', 'transaction_timestamp'])
                 AS column_name
    FROM (VALUES ('source'), ('target')) AS s (side)
)
SELECT side, column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (is_null), 0) AS BIGINT) AS null_count,
       count(*) FILTER (NOT is_null) AS distinct_count,
       coalesce(max(n) FILTER (NOT is_null), 0) AS top_count,
       CAST(min(length(text)) AS INTEGER) AS min_length, CAST(max(length(text)) AS INTEGER) AS max_length,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number
FROM wanted LEFT JOIN counted USING (side, column_name) GROUP BY side, column_name
