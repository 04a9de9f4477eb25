-- The ids that only one site has, with their rows there.
SELECT transaction_id, 'primary' AS only_in, count(*) AS row_count
FROM primary_transactions ANTI JOIN replica_transactions USING (transaction_id) GROUP BY transaction_id
UNION ALL
SELECT transaction_id, 'replica', count(*)
FROM replica_transactions ANTI JOIN primary_transactions USING (transaction_id) GROUP BY transaction_id
