SELECT cluster_id, lstatus, count(*) AS cnt
FROM workers
GROUP BY cluster_id, lstatus
