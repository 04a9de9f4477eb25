-- Each account's running total at both sites.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), bookings AS (
    SELECT account_number, try_strptime(transaction_timestamp, '%c') AS booked_at, s, t,
           CASE WHEN abs(amount) <= 1e12 THEN CAST(round(amount * 100) AS BIGINT) ELSE 0 END AS cents
    FROM sides
    WHERE account_number IS NOT NULL
      AND strftime(try_strptime(transaction_timestamp, '%c'), '%c') = transaction_timestamp
      AND transaction_timestamp >= '0001'
)
SELECT DISTINCT account_number, booked_at,
       CAST(sum(cents * s) OVER so_far AS BIGINT) AS source_cents,
       CAST(sum(cents * t) OVER so_far AS BIGINT) AS target_cents,
       source_cents - target_cents AS gap_cents
FROM bookings
WINDOW so_far AS (PARTITION BY account_number ORDER BY booked_at)
