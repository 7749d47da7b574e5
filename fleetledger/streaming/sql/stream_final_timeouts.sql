-- The watermark has millisecond precision and trails the newest heartbeat by the allowed lateness.
SELECT cluster_id, worker, ts AS last_seen, ts + INTERVAL 30 SECOND AS dead_at
FROM (SELECT DISTINCT cluster_id, worker, ts FROM heartbeats)
QUALIFY coalesce(lead(ts) OVER (PARTITION BY cluster_id, worker ORDER BY ts) > dead_at, true)
    AND dead_at <= date_trunc('millisecond', max(ts) OVER ()) - INTERVAL 20 MINUTE
