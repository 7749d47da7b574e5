SELECT id, row_number() OVER (ORDER BY weight DESC, last_ping DESC, id)::INTEGER AS place,
       cluster_id, uuid, status, worker, weight, last_ping
FROM jobs
WHERE enabled <> 0
QUALIFY place <= 100
