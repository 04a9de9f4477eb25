-- The replica after each transaction's latest change between the base time and the restore point.
WITH latest AS (
    SELECT * FROM transaction_changes
    WHERE committed_at > TIMESTAMP '2025-06-12 10:00:00' AND committed_at <= TIMESTAMP '2025-06-13 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY committed_at DESC, change_id DESC, received_at DESC
    ) = 1
)
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
       CAST(NULL AS TIMESTAMP) AS committed_at
FROM replica_transactions ANTI JOIN latest USING (transaction_id)
UNION ALL
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, committed_at
FROM latest WHERE change_type <> 'DELETE'
