WITH logged AS (
    SELECT 'worker' AS kind, cluster_id, name AS subject, id, ts, status FROM worker_history
    UNION ALL
    SELECT 'job', cluster_id, uuid, id, ts, status FROM job_history
)
SELECT kind, cluster_id, subject, count(*) OVER own AS n_rows, min(ts) OVER own AS first_ts,
       id AS last_id, ts AS last_ts, status AS last_status
FROM logged
WINDOW own AS (PARTITION BY kind, cluster_id, subject)
QUALIFY row_number() OVER (PARTITION BY kind, cluster_id, subject ORDER BY ts DESC, id DESC) = 1
