SELECT ts::DATE AS log_day, cluster_id, count(*) AS n_rows, count(DISTINCT uuid) AS n_jobs, count(error) AS n_errors,
       min(id) AS min_id, max(id) AS max_id
FROM job_history
GROUP BY ALL
