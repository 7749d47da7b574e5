WITH sent AS (
    SELECT seq, cluster_id, name, 'shutdown' AS cmd, '{}' AS content, ts + INTERVAL 60 SECOND AS valid_until,
           EXISTS (FROM workers w WHERE w.cluster_id = r.cluster_id AND w.name = r.name) AS registered,
           (SELECT min(h.ts) FROM heartbeats h
            WHERE kind = 'poll' AND h.cluster_id = r.cluster_id AND h.worker = r.name
              AND h.ts BETWEEN r.ts AND r.ts + INTERVAL 60 SECOND) AS delivered_at
    FROM (SELECT DISTINCT * FROM worker_requests WHERE op = 'shutdown') r
), traced AS (
    SELECT *,
           (SELECT min(ts) FROM worker_requests r
            WHERE op = 'set_status' AND arg = 'unloaded' AND r.cluster_id = s.cluster_id AND r.name = s.name
              AND ts >= delivered_at) AS unloaded_at
    FROM sent s
)
SELECT *,
       CASE WHEN delivered_at IS NULL THEN 'undelivered'
            WHEN unloaded_at IS NULL THEN 'delivered'
            ELSE 'unloaded' END AS outcome
FROM traced
