SELECT id, cluster_id, name, last_ping, last_ping + INTERVAL 30 SECOND AS dead_after,
       last_ping + INTERVAL 10 SECOND AS lease_until,
       (epoch_us(dead_after) - epoch_us(TIMESTAMP '2025-03-01')) / 1e6 AS left_s
FROM workers
