WITH swept AS (
    SELECT *, status IN ('alive', 'closing') AND last_ping < TIMESTAMP '2025-02-28 23:59:30' AS dies FROM workers
)
SELECT 1 AS rule_no, id, cluster_id, name AS subject, status AS old_value, 'dead' AS new_value
FROM swept
WHERE dies
UNION ALL
SELECT 2, id, cluster_id, name, lstatus, ''
FROM swept
WHERE lstatus <> '' AND (dies OR status <> 'alive' OR last_ping < TIMESTAMP '2025-02-28 23:59:50')
UNION ALL
SELECT 3, id, cluster_id, uuid, status, 'unassigned'
FROM jobs
WHERE status = 'waiting' AND last_ping < TIMESTAMP '2025-02-28 23:59:30'
UNION ALL
SELECT 4, id, cluster_id, uuid, status, 'unassigned'
FROM jobs j
WHERE status = 'running'
  AND EXISTS (FROM swept w WHERE w.cluster_id = j.cluster_id AND w.name = j.worker AND (dies OR w.status = 'dead'))
