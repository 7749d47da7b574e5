WITH starts AS (
    FROM job_history
    WINDOW log AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER log OR worker IS DISTINCT FROM lag(worker) OVER log
), assignments AS (
    SELECT cluster_id,
           CASE WHEN lead(status) OVER runs = 'running' AND lead(worker) OVER runs IS NOT DISTINCT FROM worker
                THEN (epoch_us(lead(ts) OVER runs) - epoch_us(ts)) / 1e6 END AS latency
    FROM starts
    WINDOW runs AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
    QUALIFY status = 'waiting'
)
SELECT cluster_id, count(*) AS n_assigned, count(latency) AS n_started, count(*) FILTER (latency > 30) AS n_slow,
       list(latency ORDER BY latency NULLS LAST)[(count(latency) * 50 + 99) // 100] AS p50_s,
       list(latency ORDER BY latency NULLS LAST)[(count(latency) * 95 + 99) // 100] AS p95_s,
       max(latency) AS max_s
FROM assignments
GROUP BY cluster_id
