-- The transaction ids whose rows differ between the sites, and how.
WITH sides AS (
    SELECT *, 1 AS s, 0 AS t FROM primary_transactions
    UNION ALL BY NAME
    SELECT *, 0 AS s, 1 AS t FROM replica_transactions
), tally AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
           CAST(sum(s) AS BIGINT) AS s, CAST(sum(t) AS BIGINT) AS t
    FROM sides GROUP BY ALL
), compared AS (
    SELECT transaction_id, CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows,
           bool_and(s > 0 AND t > 0) AS same_rows,
           concat_ws(',',
               CASE WHEN list_sort(list(DISTINCT [account_number]) FILTER (s > 0))
                         IS DISTINCT FROM list_sort(list(DISTINCT [account_number]) FILTER (t > 0))
                    THEN 'account_number' END,
               CASE WHEN list_sort(list(DISTINCT [transaction_type]) FILTER (s > 0))
                         IS DISTINCT FROM list_sort(list(DISTINCT [transaction_type]) FILTER (t > 0))
                    THEN 'transaction_type' END,
               CASE WHEN list_sort(list(DISTINCT [amount]) FILTER (s > 0))
                         IS DISTINCT FROM list_sort(list(DISTINCT [amount]) FILTER (t > 0))
                    THEN 'amount' END,
               CASE WHEN list_sort(list(DISTINCT [transaction_timestamp]) FILTER (s > 0))
                         IS DISTINCT FROM list_sort(list(DISTINCT [transaction_timestamp]) FILTER (t > 0))
                    THEN 'transaction_timestamp' END
           ) AS names
    FROM tally GROUP BY transaction_id HAVING bool_or(s <> t)
)
SELECT transaction_id,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'unexpected'
            WHEN same_rows THEN 'miscounted' ELSE 'changed' END AS status,
       source_rows, target_rows, CASE WHEN status = 'changed' THEN names END AS changed_columns
FROM compared
