-- How tasks ended, by what the latest probe said of their target site's storage at that moment.
WITH endings AS (
    SELECT DISTINCT event_id, target_site_id AS site_id, task, state, ts
    FROM run_ledger JOIN job_configs USING (job_id)
    WHERE state IN ('success', 'failed') AND target_site_id IS NOT NULL
), probes AS (
    SELECT site_id, probed_at,
           CASE WHEN response IS NULL THEN 'unreachable' WHEN contains(response, 'Safemode is on') THEN 'safe_mode'
                ELSE 'ready' END AS health
    FROM site_probes WHERE service = 'storage'
    QUALIFY row_number() OVER (PARTITION BY site_id, probed_at ORDER BY probe_id DESC) = 1
), counted AS (
    SELECT e.site_id, task, coalesce(health, 'unknown') AS storage_health,
           count(*) AS endings, count(*) FILTER (state = 'failed') AS failures
    FROM endings e ASOF LEFT JOIN probes p ON e.site_id = p.site_id AND e.ts >= p.probed_at
    GROUP BY ALL
)
SELECT *, failures / endings AS failure_rate FROM counted
