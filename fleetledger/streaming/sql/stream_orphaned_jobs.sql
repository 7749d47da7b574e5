WITH stored AS (
    SELECT cluster_id, name AS worker, arg_min(last_ping, id) AS ts FROM workers GROUP BY ALL
), signs AS (
    FROM stored
    UNION
    SELECT cluster_id, worker, h.ts FROM heartbeats h JOIN stored s USING (cluster_id, worker) WHERE h.ts > s.ts
), silences AS (
    FROM signs
    QUALIFY coalesce(lead(ts) OVER (PARTITION BY cluster_id, worker ORDER BY ts), (SELECT max(ts) FROM heartbeats))
            > ts + INTERVAL 30 SECOND
)
SELECT id, cluster_id, uuid, worker, min(ts) + INTERVAL 30 SECOND AS orphaned_at
FROM jobs JOIN silences USING (cluster_id, worker)
WHERE status = 'running'
GROUP BY id, cluster_id, uuid, worker
