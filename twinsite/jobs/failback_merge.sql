-- All primary rows, and the distinct replica rows of ids that the primary neither has nor deleted.
WITH latest AS (
    SELECT * FROM transaction_changes
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY committed_at DESC, change_id DESC, received_at DESC
    ) = 1
)
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, 'primary' AS origin
FROM primary_transactions
UNION ALL
SELECT DISTINCT transaction_id, account_number, transaction_type, amount, transaction_timestamp, 'replica'
FROM replica_transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM primary_transactions)
  AND transaction_id NOT IN (SELECT transaction_id FROM latest WHERE change_type = 'DELETE')
