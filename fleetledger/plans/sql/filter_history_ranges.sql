SELECT id, cluster_id, uuid, ts, status, worker, weight, pid
FROM job_history
WHERE ts BETWEEN TIMESTAMP '2025-02-08' AND TIMESTAMP '2025-02-22' AND weight NOT BETWEEN 1 AND 2
  AND status IN ('running', 'waiting', 'error') AND worker NOT IN ('node-default', 'node1')
  AND pid > 1000 AND pid <= 30000 AND enabled <> 0 AND uuid < 't'
