SELECT id, cluster_id, uuid, status, worker, weight, worker_affinity, enabled::INTEGER AS enabled
FROM jobs
WHERE (status = 'error' OR (enabled <> 0 AND (worker IS NULL OR worker = '' OR status <> 'running')))
  AND NOT (weight < 2 AND worker_affinity = '')
