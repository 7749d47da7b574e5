WITH starts AS (
    SELECT *, row_number() OVER log AS place, count(*) OVER (PARTITION BY cluster_id, uuid) AS n_logged
    FROM job_history
    WINDOW log AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER log OR worker IS DISTINCT FROM lag(worker) OVER log
)
SELECT id AS first_id, cluster_id, uuid, status, worker, ts AS valid_from, lead(ts) OVER runs AS valid_to,
       coalesce(lead(place) OVER runs, n_logged + 1) - place AS n_rows
FROM starts
WINDOW runs AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
