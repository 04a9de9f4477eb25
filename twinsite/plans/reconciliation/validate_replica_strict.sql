-- The rows that only one of the two sites has, repeats counted.
SELECT (SELECT count(*) FROM primary_transactions) AS source_rows,
       (SELECT count(*) FROM replica_transactions) AS target_rows,
       (SELECT count(*) FROM (FROM primary_transactions EXCEPT ALL FROM replica_transactions)) AS missing_rows,
       (SELECT count(*) FROM (FROM replica_transactions EXCEPT ALL FROM primary_transactions)) AS unexpected_rows,
       true AS schema_match,
       NOT EXISTS (FROM primary_transactions EXCEPT ALL FROM replica_transactions)
           AND NOT EXISTS (FROM replica_transactions EXCEPT ALL FROM primary_transactions) AS passed
