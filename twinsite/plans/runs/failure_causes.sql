-- Failures by task and by the pattern of their message's first line.
WITH failed AS (
    SELECT DISTINCT event_id, job_id, task, ts,
           translate(trim(split_part(message, chr(10), 1), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line
    FROM run_ledger WHERE state = 'failed'
)
SELECT task, coalesce(nullif(regexp_replace(line, '[0-9]+', '#', 'g'), ''), 'unknown') AS cause,
       count(*) AS failures, count(DISTINCT job_id) AS jobs, min(ts) AS first_at, max(ts) AS last_at,
       count(*) / sum(count(*)) OVER (PARTITION BY task) AS task_share
FROM failed GROUP BY task, cause
