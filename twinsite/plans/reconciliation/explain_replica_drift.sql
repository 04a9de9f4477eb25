-- Each id that differs between the sites, and whether the change feed would mend it.
WITH latest AS (
    SELECT * FROM transaction_changes
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY committed_at DESC, change_id DESC, received_at DESC
    ) = 1
), tally AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
           count(in_primary) AS p, count(in_replica) AS r, count(in_feed) AS f
    FROM (SELECT *, true AS in_primary FROM primary_transactions
          UNION ALL BY NAME
          SELECT *, true AS in_replica FROM replica_transactions
          UNION ALL BY NAME
          SELECT *, true AS in_feed FROM latest WHERE change_type <> 'DELETE')
    GROUP BY ALL
), ids AS (
    SELECT transaction_id, CAST(sum(p) AS BIGINT) AS source_rows, CAST(sum(r) AS BIGINT) AS target_rows,
           bool_and(p = f) AS mended
    FROM tally GROUP BY transaction_id HAVING bool_or(p <> r)
)
SELECT transaction_id, source_rows, target_rows, change_id,
       CASE WHEN change_id IS NULL THEN 'unexplained' WHEN mended THEN 'pending_change'
            ELSE 'incomplete_feed' END AS cause
FROM ids LEFT JOIN latest USING (transaction_id)
