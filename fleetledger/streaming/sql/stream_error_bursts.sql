WITH reports AS (
    SELECT DISTINCT seq, cluster_id, uuid, ts FROM job_requests WHERE op = 'set_status' AND status = 'error'
)
SELECT cluster_id, date_trunc('minute', ts) - to_minutes(back) AS window_start,
       count(DISTINCT uuid) AS n_jobs, count(*) AS n_reports
FROM (SELECT *, unnest(range(5)) AS back FROM reports)
GROUP BY ALL
HAVING n_jobs >= 3
