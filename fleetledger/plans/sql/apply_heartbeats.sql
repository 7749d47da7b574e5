WITH newest AS (SELECT cluster_id, worker AS name, max(ts) AS ts FROM heartbeats GROUP BY ALL)
SELECT id, cluster_id, name, status, lstatus, greatest(w.last_ping, ts) AS last_ping,
       coalesce(ts > w.last_ping, false) AS moved
FROM workers w LEFT JOIN newest USING (cluster_id, name)
