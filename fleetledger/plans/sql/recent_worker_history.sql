SELECT id, cluster_id, name, ts, status, lstatus,
       row_number() OVER (PARTITION BY cluster_id, name ORDER BY ts DESC, id DESC)::INTEGER AS recency
FROM worker_history
QUALIFY recency <= 100
