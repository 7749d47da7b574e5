WITH asked AS (
    SELECT *, row_number() OVER turns AS turn, first_value(ts) OVER turns AS first_ts
    FROM (SELECT DISTINCT seq, cluster_id, uuid, ts FROM job_requests WHERE op = 'clear_error')
    WINDOW turns AS (PARTITION BY cluster_id, uuid ORDER BY seq)
), stored AS (
    FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1
)
SELECT seq, cluster_id, uuid,
       CASE WHEN id IS NULL THEN 'not_found'
            WHEN j.status = 'error' AND turn = 1 THEN 'cleared'
            ELSE 'not_error' END AS outcome,
       CASE WHEN j.status = 'error' THEN 'unassigned' ELSE j.status END AS status, worker,
       CASE WHEN j.status <> 'error' THEN j.error END AS error,
       CASE WHEN j.status = 'error' THEN first_ts ELSE j.last_ping END AS last_ping
FROM asked LEFT JOIN stored j USING (cluster_id, uuid)
