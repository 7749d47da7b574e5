WITH asked AS (
    SELECT cluster_id, uuid, arg_max({'worker': worker, 'ts': ts}, seq) AS last, count(*) AS n,
           count(*) FILTER (worker <> '') AS n_named
    FROM (SELECT DISTINCT * FROM job_requests WHERE op = 'assign')
    GROUP BY cluster_id, uuid
)
SELECT id, cluster_id, uuid, CASE WHEN n IS NULL THEN status ELSE 'waiting' END AS status,
       CASE WHEN n IS NULL THEN worker ELSE last.worker END AS worker, coalesce(last.ts, last_ping) AS last_ping, error,
       coalesce(n, 0) AS n_requests, coalesce(n_named, 0) AS n_starts
FROM jobs LEFT JOIN asked USING (cluster_id, uuid)
