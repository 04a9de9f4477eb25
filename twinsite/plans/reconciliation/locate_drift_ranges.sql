-- The ranges of serials, at three widths, in which the sites do not hold the same rows.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), tally AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
           CAST(sum(s) AS BIGINT) AS s, CAST(sum(t) AS BIGINT) AS t
    FROM sides GROUP BY ALL
), placed AS (
    SELECT s, t, CAST(unnest([1000000, 10000, 100]) AS BIGINT) AS range_width,
           CASE WHEN regexp_full_match(transaction_id, 'TXN[0-9]{4,18}')
                THEN TRY_CAST(substr(transaction_id, 4) AS BIGINT) END AS serial
    FROM tally
)
SELECT range_width, coalesce(serial // range_width * range_width, -1) AS range_start,
       CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows
FROM placed GROUP BY ALL HAVING bool_or(s <> t)
