-- Steps through each worker's requests one by one. A null status means that the worker does not exist.
WITH RECURSIVE asked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, name ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM worker_requests)
    WHERE op IN ('register', 'delete') OR op IN ('set_status', 'set_lstatus') AND arg IS NOT NULL
), stored AS (
    FROM workers QUALIFY row_number() OVER (PARTITION BY cluster_id, name ORDER BY id) = 1
), states AS (
    SELECT cluster_id, name, 0::BIGINT AS turn, status, lstatus, last_ping, false AS is_new
    FROM stored FULL JOIN (SELECT DISTINCT cluster_id, name FROM asked) USING (cluster_id, name)
    UNION ALL
    SELECT s.cluster_id, s.name, a.turn,
           CASE WHEN op = 'register' THEN 'alive'
                WHEN s.status IS NULL OR op = 'delete' AND s.status = 'unloaded' THEN NULL
                WHEN op = 'set_status' THEN arg
                ELSE s.status END,
           CASE op WHEN 'register' THEN '' WHEN 'set_lstatus' THEN arg ELSE s.lstatus END,
           CASE WHEN op = 'delete' THEN s.last_ping ELSE ts END,
           s.is_new OR op = 'register' AND s.status IS NULL
    FROM states s JOIN asked a ON a.cluster_id = s.cluster_id AND a.name = s.name AND a.turn = s.turn + 1
), final AS (
    SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY cluster_id, name ORDER BY turn DESC) = 1
), newest AS (
    SELECT cluster_id, worker AS name, max(ts) AS ts FROM heartbeats GROUP BY ALL
)
SELECT cluster_id, name, status, lstatus, greatest(last_ping, ts) AS last_ping, is_new
FROM final LEFT JOIN newest USING (cluster_id, name)
WHERE status IS NOT NULL
