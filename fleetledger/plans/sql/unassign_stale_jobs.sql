SELECT id, cluster_id, uuid, worker, last_ping, status AS old_status,
       CASE WHEN status = 'waiting' AND last_ping < TIMESTAMP '2025-02-28 23:59:30' THEN 'unassigned'
            ELSE status END AS status
FROM jobs
