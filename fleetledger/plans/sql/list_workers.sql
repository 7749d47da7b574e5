SELECT id, cluster_id, name, status, lstatus,
       (epoch_us(last_ping) - ((epoch_us(last_ping) % 1000) + 1000) % 1000) // 1000 AS last_ping,
       workers.last_ping AS last_ping_d
FROM workers
