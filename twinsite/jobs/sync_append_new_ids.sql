-- The old replica, and all source rows whose id it did not have.
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, false AS appended
FROM replica_transactions
UNION ALL
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, true
FROM primary_transactions ANTI JOIN replica_transactions USING (transaction_id)
