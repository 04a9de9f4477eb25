-- The first of each request's 21 looks that sees a final upstream state.
WITH looks AS (
    SELECT request_id, upstream_job_id, logical_date, requested_at, unnest(generate_series(0, 600, 30)) AS waited
    FROM sync_requests JOIN job_configs USING (job_id)
), seen AS (
    SELECT request_id, waited, state, event_id
    FROM looks l JOIN run_ledger e ON e.job_id = l.upstream_job_id AND e.logical_date = l.logical_date
    WHERE task = 'validate' AND ts <= requested_at + to_seconds(waited)
    QUALIFY row_number() OVER (PARTITION BY request_id, waited ORDER BY ts DESC, event_id DESC) = 1
), endings AS (
    SELECT * FROM seen WHERE state IN ('success', 'failed', 'skipped')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY waited) = 1
)
SELECT request_id, coalesce(state, 'timeout') AS outcome, CAST(coalesce(waited, 600) AS INTEGER) AS waited_seconds,
       event_id
FROM sync_requests LEFT JOIN endings USING (request_id)
