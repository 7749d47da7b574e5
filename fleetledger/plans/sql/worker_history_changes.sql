SELECT id, cluster_id, name, ts, status, lstatus,
       lag(status) OVER log AS old_status, lag(lstatus) OVER log AS old_lstatus
FROM worker_history
WINDOW log AS (PARTITION BY cluster_id, name ORDER BY id)
QUALIFY status IS DISTINCT FROM old_status OR lstatus IS DISTINCT FROM old_lstatus
