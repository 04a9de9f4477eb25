-- The rows that break each rule of the transaction schema.
WITH checked AS (
    SELECT *,
           regexp_full_match(transaction_id, 'TXN[0-9]{4,}') IS TRUE AS id_ok,
           regexp_full_match(account_number, 'ACCT[0-9]{5,}') IS TRUE AS account_ok,
           (transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT')) IS TRUE AS type_ok,
           (amount BETWEEN 10000 AND 500000 AND abs(amount - round(amount, 2)) <= 0.00001) IS TRUE AS amount_ok,
           (strftime(try_strptime(transaction_timestamp, '%c'), '%c') = transaction_timestamp
            AND left(transaction_timestamp, 10) BETWEEN '2025-06-01' AND '2025-06-13') IS TRUE AS time_ok
    FROM primary_transactions
), verdicts AS (
    SELECT 'id_format' AS rule, id_ok AS ok, transaction_id IS NULL AS is_null FROM checked
    UNION ALL SELECT 'id_unique', count(*) OVER (PARTITION BY transaction_id) = 1, transaction_id IS NULL FROM checked
    UNION ALL SELECT 'account_format', account_ok, account_number IS NULL FROM checked
    UNION ALL SELECT 'type_known', type_ok, transaction_type IS NULL FROM checked
    UNION ALL SELECT 'amount_valid', amount_ok, amount IS NULL FROM checked
    UNION ALL SELECT 'time_valid', time_ok, transaction_timestamp IS NULL FROM checked
), rules AS (
    SELECT unnest(['id_format', 'id_unique', 'account_format', 'type_known', 'amount_valid', 'time_valid']) AS rule
)
SELECT rule, count(ok) AS checked_rows, count(*) FILTER (NOT ok) AS failed_rows,
       count(*) FILTER (NOT ok AND is_null) AS null_rows, failed_rows = 0 AS passed
FROM rules LEFT JOIN verdicts USING (rule) GROUP BY rule
