-- Runs of neighbouring source serials that the replica lacks.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), serials AS (
    SELECT TRY_CAST(substr(transaction_id, 4) AS BIGINT) AS serial, max(t) AS copied
    FROM sides WHERE regexp_full_match(transaction_id, 'TXN[0-9]{4,18}')
    GROUP BY serial HAVING max(s) = 1
), numbered AS (
    SELECT *, sum(copied) OVER (ORDER BY serial) AS run FROM serials
)
SELECT min(serial) AS first_serial, max(serial) AS last_serial, count(*) AS missing_serials
FROM numbered WHERE copied = 0 GROUP BY run
