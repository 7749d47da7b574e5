SELECT cluster_id, worker, max(ts) AS last_ping, max(ts) FILTER (kind = 'poll') AS last_poll
FROM heartbeats
GROUP BY cluster_id, worker
