-- Each insert or update with the period in which it was the transaction's valid version.
WITH changes AS (
    SELECT * FROM transaction_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
)
SELECT change_id, transaction_id, account_number, transaction_type, amount, transaction_timestamp,
       CAST(count(*) FILTER (change_type <> 'DELETE') OVER in_order AS INTEGER) AS version,
       committed_at AS valid_from, lead(committed_at) OVER in_order AS valid_to,
       coalesce(lead(change_type) OVER in_order = 'DELETE', false) AS ended_by_delete
FROM changes
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY committed_at, change_id)
QUALIFY change_type <> 'DELETE'
