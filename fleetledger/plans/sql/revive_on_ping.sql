WITH newest AS (SELECT cluster_id, worker AS name, max(ts) AS ts FROM heartbeats GROUP BY ALL)
SELECT id, cluster_id, name, CASE WHEN ts IS NULL THEN w.status ELSE 'alive' END AS status, lstatus,
       greatest(w.last_ping, ts) AS last_ping,
       CASE WHEN ts IS NOT NULL AND lstatus = 'leader' THEN greatest(w.last_ping, ts) END AS lease_ts,
       ts IS NOT NULL AND w.status <> 'alive' AS revived
FROM workers w LEFT JOIN newest USING (cluster_id, name)
