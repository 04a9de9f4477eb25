-- The replica after each transaction's latest change.
WITH latest AS (
    SELECT * FROM transaction_changes
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY committed_at DESC, change_id DESC, received_at DESC
    ) = 1
)
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
       CAST(NULL AS BIGINT) AS change_id
FROM replica_transactions ANTI JOIN latest USING (transaction_id)
UNION ALL
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, change_id
FROM latest WHERE change_type <> 'DELETE'
