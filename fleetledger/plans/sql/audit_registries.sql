WITH checked AS (
    SELECT 'workers' AS table_name, id, cluster_id, name AS subject, [
        CASE WHEN count(*) OVER (PARTITION BY cluster_id, name) > 1 THEN 'duplicate_key' END,
        CASE WHEN status NOT IN ('alive', 'closing', 'dead', 'unloaded') THEN 'bad_status' END,
        CASE WHEN lstatus NOT IN ('', 'candidate', 'leader') THEN 'bad_lstatus' END,
        CASE WHEN lstatus = 'leader'
              AND EXISTS (FROM workers o
                      WHERE o.cluster_id = w.cluster_id AND o.name <> w.name AND o.lstatus = 'leader')
             THEN 'many_leaders' END] AS problems
    FROM workers w
    UNION ALL
    SELECT 'jobs', id, cluster_id, uuid, [
        CASE WHEN count(*) OVER (PARTITION BY cluster_id, uuid) > 1 THEN 'duplicate_key' END,
        CASE WHEN status NOT IN ('unassigned', 'waiting', 'running', 'error') THEN 'bad_status' END,
        CASE WHEN status IN ('waiting', 'running') AND coalesce(worker, '') = '' THEN 'no_worker' END,
        CASE WHEN worker <> '' AND NOT EXISTS (FROM workers w WHERE w.cluster_id = j.cluster_id AND w.name = j.worker)
             THEN 'unknown_worker' END]
    FROM jobs j
    UNION ALL
    SELECT 'messages', id, cluster_id, worker, ['unknown_worker']
    FROM messages m
    WHERE NOT EXISTS (FROM workers w WHERE w.cluster_id = m.cluster_id AND w.name = m.worker)
)
FROM (SELECT table_name, id, unnest(problems) AS problem, cluster_id, subject FROM checked)
WHERE problem IS NOT NULL
