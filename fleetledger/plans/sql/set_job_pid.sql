WITH asked AS (
    SELECT cluster_id, uuid, arg_max({'pid': pid, 'ts': ts}, seq) AS last, count(DISTINCT seq) AS n
    FROM job_requests
    WHERE op = 'set_pid'
    GROUP BY cluster_id, uuid
)
SELECT id, cluster_id, uuid, CASE WHEN n IS NULL THEN pid ELSE last.pid END AS pid,
       coalesce(last.ts, last_ping) AS last_ping, coalesce(n, 0) AS n_requests
FROM jobs LEFT JOIN asked USING (cluster_id, uuid)
