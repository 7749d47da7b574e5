WITH starts AS (
    FROM job_history QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY cluster_id, uuid ORDER BY ts, id)
), moves AS (
    SELECT cluster_id, uuid, status AS from_status, lead(status) OVER runs AS to_status,
           (epoch_us(lead(ts) OVER runs) - epoch_us(ts)) / 1e6 AS stay_s
    FROM starts
    WINDOW runs AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
    QUALIFY to_status IS NOT NULL
)
SELECT cluster_id, from_status, to_status, count(*) AS n_transitions, count(DISTINCT uuid) AS n_jobs,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_id, from_status) AS share, avg(stay_s) AS mean_stay_s
FROM moves
GROUP BY cluster_id, from_status, to_status
