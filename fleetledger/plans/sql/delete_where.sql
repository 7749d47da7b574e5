SELECT id, cluster_id, ts, uuid, status, worker, error
FROM job_history
WHERE (ts < TIMESTAMP '2025-02-15' AND status <> 'error' AND worker <> 'node-default') IS NOT TRUE
