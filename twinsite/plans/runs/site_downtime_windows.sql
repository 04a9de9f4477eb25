-- Each series of bad probes of a service, up to the next good one.
WITH probes AS (
    SELECT DISTINCT *, response IS NULL OR (service = 'storage' AND contains(response, 'Safemode is on')) AS bad
    FROM site_probes
), numbered AS (
    SELECT *, count(*) FILTER (NOT bad)
                  OVER (PARTITION BY site_id, service ORDER BY probed_at DESC, probe_id DESC) AS good_from_here
    FROM probes
)
SELECT first(probe_id ORDER BY probed_at, probe_id) AS first_probe_id, site_id, service,
       min(probed_at) AS down_from, min(probed_at) FILTER (NOT bad) AS up_at,
       count(*) FILTER (bad) AS bad_probes, count(*) FILTER (response IS NULL) AS unreachable_probes
FROM numbered GROUP BY site_id, service, good_from_here HAVING bad_probes > 0
