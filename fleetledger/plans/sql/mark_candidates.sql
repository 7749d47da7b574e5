WITH marked AS (
    SELECT *,
           NOT EXISTS (FROM workers o WHERE o.cluster_id = w.cluster_id AND o.lstatus = 'leader')
           AND EXISTS (FROM worker_requests r WHERE op = 'announce' AND r.cluster_id = w.cluster_id AND r.name = w.name)
           AS announced
    FROM workers w
)
SELECT id, cluster_id, name, CASE WHEN announced THEN 'candidate' ELSE lstatus END AS lstatus,
       CASE WHEN announced THEN TIMESTAMP '2025-03-01 00:30:00' ELSE last_ping END AS last_ping, announced
FROM marked
