-- The age of each sync's last validation at the end of every due day.
WITH due (job_id, report_date) AS (
    SELECT job_id,
           CAST(unnest(generate_series(
               greatest(start_date, DATE '2025-05-17'), DATE '2025-06-13', INTERVAL 1 DAY
           )) AS DATE)
    FROM job_configs WHERE kind = 'sync'
)
SELECT d.job_id, report_date, max(ts) AS last_good_at,
       (epoch_us(CAST(report_date + 1 AS TIMESTAMP)) - epoch_us(last_good_at)) // 1000000 AS stale_seconds,
       stale_seconds IS NULL OR stale_seconds > 86400 AS breach
FROM due d LEFT JOIN run_ledger e
  ON e.job_id = d.job_id AND task = 'validate' AND state = 'success' AND ts < report_date + 1
GROUP BY d.job_id, report_date
