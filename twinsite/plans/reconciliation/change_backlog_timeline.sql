-- The changes that were committed but not yet received, at every whole minute.
WITH changes AS (
    SELECT committed_at, received_at FROM transaction_changes
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), minutes AS (
    SELECT *, unnest(generate_series(date_trunc('minute', committed_at), received_at, INTERVAL 1 MINUTE)) AS moment
    FROM changes
)
SELECT moment, count(*) AS pending_changes, min(committed_at) AS oldest_committed_at
FROM minutes WHERE committed_at <= moment AND received_at > moment GROUP BY moment
