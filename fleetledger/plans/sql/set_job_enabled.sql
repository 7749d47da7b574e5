WITH asked AS (
    SELECT cluster_id, uuid, arg_max(op, seq) = 'enable' AS wanted, count(DISTINCT seq) AS n
    FROM job_requests
    WHERE op IN ('enable', 'disable')
    GROUP BY cluster_id, uuid
)
SELECT id, cluster_id, uuid, coalesce(wanted, j.enabled <> 0) AS enabled,
       coalesce(wanted <> (j.enabled <> 0), false) AS changed, coalesce(n, 0) AS n_requests, status, last_ping
FROM jobs j LEFT JOIN asked USING (cluster_id, uuid)
