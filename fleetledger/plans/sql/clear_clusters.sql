WITH stored AS (
    SELECT 'workers' AS table_name, cluster_id FROM workers
    UNION ALL SELECT 'jobs', cluster_id FROM jobs
    UNION ALL SELECT 'messages', cluster_id FROM messages
    UNION ALL SELECT 'worker_history', cluster_id FROM worker_history
    UNION ALL SELECT 'job_history', cluster_id FROM job_history
)
SELECT table_name, cluster_id, count(*) AS rows_before, count(*) FILTER (value IS NULL) AS rows_after
FROM stored LEFT JOIN (FROM cluster_settings WHERE name = 'retired' AND value = '1') USING (cluster_id)
GROUP BY table_name, cluster_id
