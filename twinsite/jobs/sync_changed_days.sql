-- What has to happen to each booking day of the replica to make it equal the source.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), tally AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
           CAST(sum(s) AS BIGINT) AS s, CAST(sum(t) AS BIGINT) AS t
    FROM sides GROUP BY ALL
), dated AS (
    SELECT CASE WHEN strftime(try_strptime(transaction_timestamp, '%c'), '%c') = transaction_timestamp
          AND transaction_timestamp >= '0001'
                THEN left(transaction_timestamp, 10) ELSE 'undated' END AS booking_day, s, t
    FROM tally
)
SELECT booking_day,
       CASE WHEN sum(t) = 0 THEN 'added' WHEN sum(s) = 0 THEN 'removed'
            WHEN bool_and(s = t) THEN 'kept' ELSE 'rewritten' END AS action,
       CAST(sum(t) AS BIGINT) AS rows_before, CAST(sum(s) AS BIGINT) AS rows_after
FROM dated GROUP BY booking_day
