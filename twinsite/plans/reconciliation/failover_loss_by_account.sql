-- The accounts with unreplicated transactions, ranked by the money in them.
WITH bookings AS (
    SELECT account_number, transaction_id NOT IN (SELECT transaction_id FROM replica_transactions) AS lost,
           abs(CASE WHEN abs(amount) <= 1e12 THEN CAST(round(amount * 100) AS BIGINT) ELSE 0 END) AS cents
    FROM primary_transactions WHERE account_number IS NOT NULL
), accounts AS (
    SELECT account_number, count(*) AS account_rows, count(*) FILTER (lost) AS lost_rows,
           CAST(sum(cents) FILTER (lost) AS BIGINT) AS lost_cents
    FROM bookings GROUP BY account_number HAVING lost_rows > 0
)
SELECT *, rank() OVER worst_first AS loss_rank,
       sum(lost_cents) OVER worst_first / nullif(sum(lost_cents) OVER (), 0) AS cumulative_share
FROM accounts
WINDOW worst_first AS (ORDER BY lost_cents DESC)
