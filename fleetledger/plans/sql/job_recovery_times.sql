-- Counting the running rows before each row cuts a log into stretches that end with one. Each has at most one outage.
WITH stretches AS (
    SELECT *, row_number() OVER log AS place,
           count(*) FILTER (status = 'running') OVER (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
    FROM job_history
    WINDOW log AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
), down AS (
    FROM stretches QUALIFY place >= min(place) FILTER (status = 'error') OVER (PARTITION BY cluster_id, uuid, stretch)
)
SELECT arg_min(id, place) AS first_id, cluster_id, uuid, min(ts) AS failed_at,
       arg_min_null(worker, place) AS failed_on, arg_min_null(error, place) AS error,
       count(*) FILTER (status = 'error') AS n_error_rows, min(ts) FILTER (status <> 'error') AS cleared_at,
       min(ts) FILTER (status = 'running') AS recovered_at, min(worker) FILTER (status = 'running') AS recovered_on,
       (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS downtime_s
FROM down
GROUP BY cluster_id, uuid, stretch
