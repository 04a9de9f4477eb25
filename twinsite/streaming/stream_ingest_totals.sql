-- Rows and cents per booking hour and type, of the rows whose time can be read.
SELECT date_trunc('hour', try_strptime(transaction_timestamp, '%c')) AS booking_hour,
       CASE WHEN transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER', 'PAYMENT')
            THEN transaction_type ELSE 'other' END AS type_group,
       count(*) AS row_count,
       CAST(sum(CASE WHEN abs(amount) <= 1e12 THEN CAST(round(amount * 100) AS BIGINT) ELSE 0 END) AS BIGINT)
           AS total_cents
FROM primary_transactions
WHERE strftime(try_strptime(transaction_timestamp, '%c'), '%c') = transaction_timestamp
  AND transaction_timestamp >= '0001'
GROUP BY ALL
