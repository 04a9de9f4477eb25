-- Rows and cents of both sites by day and type, with subtotals.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), bookings AS (
    SELECT CASE WHEN strftime(try_strptime(transaction_timestamp, '%c'), '%c') = transaction_timestamp
          AND transaction_timestamp >= '0001'
                THEN left(transaction_timestamp, 10) ELSE 'undated' END AS day,
           CASE WHEN transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT')
                THEN transaction_type ELSE 'other' END AS kind,
           CASE WHEN abs(amount) <= 1e12 THEN CAST(round(amount * 100) AS BIGINT) ELSE 0 END AS cents, s, t
    FROM sides
)
SELECT coalesce(day, 'all') AS booking_day, coalesce(kind, 'all') AS type_group,
       count(*) FILTER (s = 1) AS source_rows, count(*) FILTER (t = 1) AS target_rows,
       CAST(coalesce(sum(cents * s), 0) AS BIGINT) AS source_cents,
       CAST(coalesce(sum(cents * t), 0) AS BIGINT) AS target_cents,
       source_rows = target_rows AND source_cents = target_cents AS balanced
FROM bookings GROUP BY CUBE (day, kind)
