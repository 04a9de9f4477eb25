-- The distinct rows that the two sites hold a different number of times.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), tally AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
           CAST(sum(s) AS BIGINT) AS s, CAST(sum(t) AS BIGINT) AS t
    FROM sides GROUP BY ALL
)
SELECT * RENAME (s AS source_copies, t AS target_copies) FROM tally WHERE s <> t
