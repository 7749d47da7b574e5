SELECT cluster_id, worker, ts AS last_seen, ts + INTERVAL 30 SECOND AS dead_at
FROM (SELECT DISTINCT cluster_id, worker, ts FROM heartbeats)
QUALIFY coalesce(lead(ts) OVER (PARTITION BY cluster_id, worker ORDER BY ts), max(ts) OVER ()) > dead_at
