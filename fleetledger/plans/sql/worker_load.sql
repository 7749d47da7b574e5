WITH loads AS (
    SELECT w.cluster_id, name, count(j.id) AS n_jobs, coalesce(sum(weight), 0) AS total_weight
    FROM (SELECT DISTINCT cluster_id, name FROM workers WHERE status = 'alive') w
    LEFT JOIN jobs j ON j.cluster_id = w.cluster_id AND j.worker = w.name AND j.status IN ('waiting', 'running')
    GROUP BY ALL
)
SELECT *, avg(total_weight) OVER (PARTITION BY cluster_id) AS cluster_mean,
       total_weight / nullif(cluster_mean, 0) AS load_ratio
FROM loads
