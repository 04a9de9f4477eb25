-- After a full sync the replica holds every source row, untouched.
SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp
FROM primary_transactions
