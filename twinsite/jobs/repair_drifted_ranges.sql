-- What a patch of the differing ranges of a hundred serials carries, and the replica's size around it.
WITH tally AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp, sum(s) AS s, sum(t) AS t
    FROM (SELECT *, 1 AS s, 0 AS t FROM primary_transactions
          UNION ALL BY NAME
          SELECT *, 0 AS s, 1 AS t FROM replica_transactions)
    GROUP BY ALL
), drifted AS (
    SELECT sum(s) AS source_rows FROM tally
    GROUP BY CASE WHEN regexp_full_match(transaction_id, 'TXN[0-9]{4,18}')
                  THEN TRY_CAST(substr(transaction_id, 4) AS BIGINT) // 100 END
    HAVING bool_or(s <> t)
)
SELECT count(*) AS drifted_ranges, CAST(coalesce(sum(source_rows), 0) AS BIGINT) AS patch_rows,
       (SELECT count(*) FROM replica_transactions) AS rows_before,
       (SELECT count(*) FROM primary_transactions) AS rows_after
FROM drifted
