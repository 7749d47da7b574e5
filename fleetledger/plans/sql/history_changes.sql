SELECT 'worker_history' AS table_name, id, cluster_id, name AS subject, ts,
       CASE WHEN lag(id) OVER worker_log IS NULL THEN 'insert' ELSE concat_ws(',',
           CASE WHEN status <> lag(status) OVER worker_log THEN 'status' END,
           CASE WHEN lstatus <> lag(lstatus) OVER worker_log THEN 'lstatus' END) END AS changed
FROM worker_history
WINDOW worker_log AS (PARTITION BY cluster_id, name ORDER BY id)
QUALIFY changed <> ''
UNION ALL
SELECT 'job_history', id, cluster_id, uuid, ts,
       CASE WHEN lag(id) OVER job_log IS NULL THEN 'insert' ELSE concat_ws(',',
           CASE WHEN status <> lag(status) OVER job_log THEN 'status' END,
           CASE WHEN worker IS DISTINCT FROM lag(worker) OVER job_log THEN 'worker' END,
           CASE WHEN weight <> lag(weight) OVER job_log THEN 'weight' END,
           CASE WHEN worker_affinity IS DISTINCT FROM lag(worker_affinity) OVER job_log THEN 'worker_affinity' END,
           CASE WHEN error IS DISTINCT FROM lag(error) OVER job_log THEN 'error' END,
           CASE WHEN enabled <> lag(enabled) OVER job_log THEN 'enabled' END) END AS changed
FROM job_history
WINDOW job_log AS (PARTITION BY cluster_id, uuid ORDER BY id)
QUALIFY changed <> ''
