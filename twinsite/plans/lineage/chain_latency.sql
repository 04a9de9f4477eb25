-- How long after each day's ingest every replica down its chain was first validated.
WITH RECURSIVE chains AS (
    SELECT job_id, kind, start_date, job_id AS root_job_id, 0 AS depth
    FROM job_configs WHERE upstream_job_id IS NULL AND kind = 'ingest'
    UNION ALL
    SELECT job.job_id, job.kind, job.start_date, root_job_id, depth + 1
    FROM chains JOIN job_configs job ON job.upstream_job_id = chains.job_id
), validated AS (
    SELECT job_id, logical_date, min(ts) AS ts FROM run_ledger
    WHERE task = 'validate' AND state = 'success' GROUP BY ALL
)
SELECT chains.job_id, origin.logical_date, root_job_id, depth, origin.ts AS ingested_at, own.ts AS replicated_at,
       (epoch_us(own.ts) - epoch_us(origin.ts)) / 1e6 AS latency_seconds
FROM chains
JOIN validated origin ON origin.job_id = root_job_id AND origin.logical_date >= start_date
LEFT JOIN validated own ON own.job_id = chains.job_id AND own.logical_date = origin.logical_date
WHERE kind = 'sync' AND depth > 0
