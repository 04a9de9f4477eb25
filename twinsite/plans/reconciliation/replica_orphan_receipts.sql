-- Replica receipts whose transaction is not in the replica.
SELECT receipt_id, transaction_id, count(*) AS receipt_rows,
       transaction_id IN (SELECT transaction_id FROM primary_transactions) AS recoverable
FROM replica_receipts ANTI JOIN replica_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY receipt_id, transaction_id
