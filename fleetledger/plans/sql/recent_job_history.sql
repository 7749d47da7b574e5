SELECT id, cluster_id, uuid, ts, status, worker, weight, worker_affinity, error, enabled::INTEGER AS enabled, pid,
       row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY ts DESC, id DESC)::INTEGER AS recency
FROM job_history
QUALIFY recency <= 100
