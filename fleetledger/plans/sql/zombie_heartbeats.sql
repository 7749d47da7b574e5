WITH stored AS (
    SELECT cluster_id, name AS worker, arg_min(status, id) AS stored_status FROM workers GROUP BY ALL
), registered AS (
    SELECT cluster_id, name AS worker, min(ts) AS since FROM worker_requests WHERE op = 'register' GROUP BY ALL
), reports AS (
    SELECT cluster_id, name AS worker, ts, arg_max(CASE WHEN op = 'register' THEN 'alive' ELSE arg END, seq) AS status
    FROM worker_requests
    WHERE op = 'register' OR op = 'set_status' AND arg IS NOT NULL
    GROUP BY ALL
), beats AS (
    SELECT cluster_id, worker, h.ts, coalesce(status, stored_status) AS held,
           stored_status IS NULL AND (since IS NULL OR since > h.ts) AS is_unknown
    FROM (SELECT DISTINCT * FROM heartbeats) h
    ASOF LEFT JOIN reports USING (cluster_id, worker, ts)
    LEFT JOIN stored USING (cluster_id, worker)
    LEFT JOIN registered USING (cluster_id, worker)
)
SELECT cluster_id, worker, CASE WHEN is_unknown THEN 'unknown' ELSE held END AS held_as,
       count(*) AS n_beats, min(ts) AS first_ts, max(ts) AS last_ts
FROM beats
WHERE is_unknown OR held IN ('dead', 'unloaded')
GROUP BY ALL
