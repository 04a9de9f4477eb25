-- The most writes active at a site at the start of any of them, per date.
WITH writes AS (
    SELECT job_id, logical_date, attempt,
           min(ts) FILTER (state = 'running') AS started_at,
           max(ts) FILTER (state IN ('success', 'failed')) AS ended_at
    FROM run_ledger WHERE task = 'write'
    GROUP BY ALL HAVING started_at < ended_at
), sited AS (
    SELECT target_site_id AS site_id, started_at, ended_at FROM writes JOIN job_configs USING (job_id)
), starts AS (
    SELECT site_id, started_at, count(*) AS started FROM sited GROUP BY ALL
), loads AS (
    SELECT s.site_id, s.started_at, s.started, count(*) AS active
    FROM starts s JOIN sited w ON w.site_id = s.site_id AND w.started_at <= s.started_at AND s.started_at < w.ended_at
    GROUP BY ALL
)
SELECT site_id, CAST(started_at AS DATE) AS write_date, CAST(sum(started) AS BIGINT) AS started_writes,
       max(active) AS peak_writes, first(started_at ORDER BY active DESC, started_at) AS peak_at
FROM loads GROUP BY site_id, write_date
