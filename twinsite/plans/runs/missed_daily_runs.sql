-- Stretches of consecutive due dates without any event.
WITH due (job_id, logical_date) AS (
    SELECT job_id,
           CAST(unnest(generate_series(
               greatest(start_date, DATE '2025-05-17'), DATE '2025-06-13', INTERVAL 1 DAY
           )) AS DATE)
    FROM job_configs
), missed AS (
    SELECT *, logical_date - CAST(row_number() OVER (PARTITION BY job_id ORDER BY logical_date) AS INTEGER) AS stretch
    FROM due ANTI JOIN run_ledger USING (job_id, logical_date)
)
SELECT job_id, min(logical_date) AS first_date, max(logical_date) AS last_date,
       CAST(count(*) AS INTEGER) AS missed_days, last_date = DATE '2025-06-13' AS ongoing
FROM missed GROUP BY job_id, stretch
