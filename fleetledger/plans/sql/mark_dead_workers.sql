SELECT id, cluster_id, name, last_ping, status AS old_status,
       CASE WHEN status IN ('alive', 'closing') AND last_ping < TIMESTAMP '2025-02-28 23:59:30' THEN 'dead'
            ELSE status END AS status
FROM workers
