WITH marked AS (
    SELECT *,
           NOT EXISTS (FROM workers o WHERE o.cluster_id = w.cluster_id AND o.lstatus = 'leader')
           AND EXISTS (FROM worker_requests r WHERE op = 'announce' AND r.cluster_id = w.cluster_id AND r.name = w.name)
           AS announced
    FROM workers w
), standing AS (
    SELECT *, announced OR lstatus = 'candidate' AS stands FROM marked
), judged AS (
    SELECT *,
           CASE WHEN lstatus = 'leader' THEN 'incumbent'
                WHEN NOT stands THEN 'none'
                WHEN EXISTS (FROM standing o WHERE o.cluster_id = w.cluster_id
                                               AND (o.lstatus = 'leader' OR o.stands AND o.name > w.name)) THEN 'lost'
                ELSE 'elected' END AS outcome
    FROM standing w
)
SELECT id, cluster_id, name, CASE outcome WHEN 'elected' THEN 'leader' WHEN 'lost' THEN '' ELSE lstatus END AS lstatus,
       CASE WHEN stands THEN TIMESTAMP '2025-03-01 00:30:00' ELSE last_ping END AS last_ping, outcome
FROM judged
