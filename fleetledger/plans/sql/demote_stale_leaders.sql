SELECT id, cluster_id, name, status, last_ping, lstatus AS old_lstatus,
       CASE WHEN status <> 'alive' OR last_ping < TIMESTAMP '2025-02-28 23:59:50' THEN '' ELSE lstatus END AS lstatus
FROM workers
