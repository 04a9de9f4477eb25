-- Each sync's latest write, traced through earlier upstream writes to one that is no copy.
WITH RECURSIVE writes AS (
    SELECT job_id, kind, upstream_job_id, logical_date, ts
    FROM run_ledger JOIN job_configs USING (job_id) WHERE task = 'write' AND state = 'success'
    QUALIFY row_number() OVER (PARTITION BY job_id, ts ORDER BY event_id DESC) = 1
), steps AS (
    SELECT w.job_id, w.ts, u.job_id AS next_job, max(u.ts) AS next_ts
    FROM writes w JOIN writes u ON u.job_id = w.upstream_job_id AND u.ts < w.ts
    WHERE w.kind = 'sync' GROUP BY ALL
), starts AS (
    SELECT job_id, max(ts) AS copied_at FROM writes WHERE kind = 'sync' GROUP BY job_id
), walk AS (
    SELECT job_id AS sync_id, job_id, copied_at AS ts, 0 AS hops FROM starts
    UNION ALL
    SELECT sync_id, next_job, next_ts, hops + 1 FROM walk JOIN steps USING (job_id, ts)
), origins AS (
    SELECT sync_id, job_id AS origin_job_id, logical_date AS origin_date, ts AS origin_at, hops
    FROM walk JOIN writes USING (job_id, ts) WHERE kind <> 'sync'
)
SELECT job_id, copied_at, origin_job_id, origin_date, origin_at, hops
FROM job_configs LEFT JOIN starts USING (job_id) LEFT JOIN origins ON sync_id = job_id
WHERE kind = 'sync'
