SELECT * EXCLUDE (config)
FROM jobs ANTI JOIN (FROM job_requests WHERE op = 'delete') USING (cluster_id, uuid)
