SELECT id, cluster_id, uuid, status, worker, weight, last_ping
FROM jobs
WHERE weight >= 2 AND last_ping < TIMESTAMP '2025-02-28' AND status <> 'running'
