-- Every raw transaction with the reason for which it is quarantined, or null if it is stored.
WITH checked AS (
    SELECT *,
           regexp_full_match(transaction_id, 'TXN[0-9]{4,}') IS TRUE AS id_ok,
           regexp_full_match(account_number, 'ACCT[0-9]{5,}') IS TRUE AS account_ok,
           (transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT')) IS TRUE AS type_ok,
           (amount BETWEEN 10000 AND 500000 AND abs(amount - round(amount, 2)) <= 0.00001) IS TRUE AS amount_ok,
           (strftime(try_strptime(transaction_timestamp, '%c'), '%c') = transaction_timestamp
            AND left(transaction_timestamp, 10) BETWEEN '2025-06-01' AND '2025-06-13') IS TRUE AS time_ok
    FROM primary_transactions
), faulted AS (
    SELECT transaction_id, account_number, transaction_type, amount, transaction_timestamp,
           CASE WHEN NOT id_ok THEN 'bad_id' WHEN NOT account_ok THEN 'bad_account' WHEN NOT type_ok THEN 'bad_type'
                WHEN NOT amount_ok THEN 'bad_amount' WHEN NOT time_ok THEN 'bad_time' END AS fault
    FROM checked
)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN row_number() OVER same_id > 1 THEN 'repeated_id' END) AS reject_reason
FROM faulted
WINDOW same_id AS (
    PARTITION BY transaction_id, fault ORDER BY transaction_timestamp, account_number, transaction_type, amount
)
