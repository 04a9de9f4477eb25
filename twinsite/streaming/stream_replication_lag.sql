-- The lag of deliveries in ten-minute windows of commit time that slide by five.
WITH lags AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, committed_at) - to_minutes(unnest([0, 5])) AS window_start,
           greatest(epoch_us(received_at) - epoch_us(committed_at), 0) / 1e6 AS seconds
    FROM transaction_changes
)
SELECT window_start, count(*) AS deliveries, avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds,
       count(*) FILTER (seconds > 600) AS slow_deliveries
FROM lags GROUP BY window_start
