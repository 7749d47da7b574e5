FROM messages
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM messages) + row_number() OVER (ORDER BY seq), cluster_id, worker, 'start',
       json_object('uuid', uuid)::VARCHAR, ts, ts + INTERVAL 30 SECOND
FROM (SELECT DISTINCT * FROM job_requests WHERE op = 'assign' AND worker <> '') SEMI JOIN jobs USING (cluster_id, uuid)
