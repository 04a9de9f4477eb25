-- What the latest probe before each request said of the three services that it needs.
WITH needs AS (
    SELECT request_id, requested_at,
           unnest(['source_compute', 'source_storage', 'target_storage']) AS need,
           unnest([source_site_id, source_site_id, target_site_id]) AS site_id,
           unnest(['compute', 'storage', 'storage']) AS service
    FROM sync_requests LEFT JOIN job_configs USING (job_id)
), probes AS (
    SELECT site_id, service, probed_at,
           CASE WHEN response IS NULL THEN 'unreachable'
                WHEN service = 'storage' AND contains(response, 'Safemode is on') THEN 'safe_mode'
                ELSE 'ready' END AS health
    FROM site_probes
    QUALIFY row_number() OVER (PARTITION BY site_id, service, probed_at ORDER BY probe_id DESC) = 1
), checked AS (
    SELECT request_id, need, coalesce(health, 'unknown') AS health
    FROM needs n ASOF LEFT JOIN probes p
      ON n.site_id = p.site_id AND n.service = p.service AND n.requested_at >= p.probed_at
)
SELECT request_id,
       max(health) FILTER (need = 'source_compute') AS source_compute,
       max(health) FILTER (need = 'source_storage') AS source_storage,
       max(health) FILTER (need = 'target_storage') AS target_storage,
       bool_and(health = 'ready') AS may_start
FROM checked GROUP BY request_id
