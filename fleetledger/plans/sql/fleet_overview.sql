WITH w AS (
    SELECT cluster_id, count(*) AS n_workers, count(*) FILTER (status = 'alive') AS n_alive,
           count(*) FILTER (lstatus = 'leader') AS n_leaders, max(name) FILTER (lstatus = 'leader') AS leader
    FROM workers
    GROUP BY cluster_id
), j AS (
    SELECT cluster_id, count(*) AS n_jobs, count(*) FILTER (enabled <> 0) AS n_enabled,
           count(*) FILTER (status = 'running') AS n_running, count(*) FILTER (status = 'error') AS n_failed,
           sum(weight) FILTER (status = 'running') AS running_weight
    FROM jobs
    GROUP BY cluster_id
), m AS (
    SELECT cluster_id, count(*) FILTER (valid_until >= TIMESTAMP '2025-03-01') AS n_queued,
           count(*) FILTER (valid_until < TIMESTAMP '2025-03-01') AS n_expired
    FROM messages
    GROUP BY cluster_id
)
SELECT cluster_id, coalesce(n_workers, 0) AS n_workers, coalesce(n_alive, 0) AS n_alive,
       coalesce(n_leaders, 0) AS n_leaders, leader, coalesce(n_jobs, 0) AS n_jobs, coalesce(n_enabled, 0) AS n_enabled,
       coalesce(n_running, 0) AS n_running, coalesce(n_failed, 0) AS n_failed,
       coalesce(running_weight, 0) AS running_weight, coalesce(n_queued, 0) AS n_queued,
       coalesce(n_expired, 0) AS n_expired, value AS db_version
FROM w FULL JOIN j USING (cluster_id) FULL JOIN m USING (cluster_id)
LEFT JOIN (FROM cluster_settings WHERE name = 'db_version') USING (cluster_id)
