WITH asked AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, name ORDER BY seq) AS turn
    FROM (SELECT DISTINCT seq, cluster_id, name FROM worker_requests WHERE op = 'delete')
), stored AS (
    SELECT cluster_id, name, arg_min(status, id) AS status,
           count(*) FILTER (status = 'unloaded') AS n_unloaded, count(*) FILTER (status <> 'unloaded') AS n_others
    FROM workers
    GROUP BY cluster_id, name
)
SELECT seq, cluster_id, name,
       CASE WHEN status IS NULL THEN 'missing'
            WHEN status <> 'unloaded' THEN 'not_unloaded'
            WHEN turn = 1 THEN 'deleted'
            WHEN n_others = 0 THEN 'missing'
            ELSE 'not_unloaded' END AS outcome,
       CASE WHEN status = 'unloaded' AND turn = 1 THEN n_unloaded ELSE 0 END AS rows_removed
FROM asked LEFT JOIN stored USING (cluster_id, name)
