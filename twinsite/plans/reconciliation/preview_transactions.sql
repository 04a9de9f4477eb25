-- The first five transactions, shorter ids first.
SELECT CAST(row_number() OVER by_id AS INTEGER) AS position,
       transaction_id, account_number, transaction_type, amount, transaction_timestamp
FROM primary_transactions
WINDOW by_id AS (
    ORDER BY length(transaction_id), transaction_id, account_number, transaction_type, amount, transaction_timestamp
)
QUALIFY position <= 5
