WITH asked AS (
    SELECT cluster_id, name, arg_max(arg, seq) AS arg, arg_max(ts, seq) AS ts, count(DISTINCT seq) AS n
    FROM worker_requests
    WHERE op = 'set_lstatus' AND arg IS NOT NULL
    GROUP BY cluster_id, name
)
SELECT id, cluster_id, name, status, coalesce(arg, lstatus) AS lstatus, coalesce(ts, last_ping) AS last_ping,
       coalesce(n, 0) AS n_requests
FROM workers LEFT JOIN asked USING (cluster_id, name)
