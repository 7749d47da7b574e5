SELECT *, row_number() OVER (ORDER BY seq) AS id FROM (SELECT DISTINCT seq, cluster_id, ts FROM job_requests)
