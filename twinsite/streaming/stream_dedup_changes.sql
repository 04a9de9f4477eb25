-- The first delivery of every change.
SELECT change_id, change_type, transaction_id, account_number, transaction_type, amount, transaction_timestamp,
       committed_at, received_at
FROM transaction_changes
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
