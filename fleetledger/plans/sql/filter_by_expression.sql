SELECT id, cluster_id, worker, cmd, (epoch_us(valid_until) - epoch_us(created)) / 1e6 AS lifetime_s,
       (epoch_us(valid_until) - epoch_us(TIMESTAMP '2025-03-01')) / 1e6 AS left_s
FROM messages
WHERE left_s >= 0 AND left_s * 4 < lifetime_s AND cmd <> 'report'
