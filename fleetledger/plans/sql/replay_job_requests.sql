-- Steps through each job's requests one by one. A null status means that the job does not exist.
WITH RECURSIVE parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM (SELECT DISTINCT * FROM job_requests))
), asked AS MATERIALIZED (
    SELECT cluster_id, uuid, ts, op, worker, status, error, pid,
           row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY seq) AS turn,
           coalesce(CASE WHEN json_type(doc, '$.general.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN nullif((doc ->> '$.general.weight')::DOUBLE, 0) END, 1) AS weight,
           coalesce(array_to_string([json_extract_string(item, '$')
                                     FOR item IN json_extract(doc, '$.general.worker_affinity[*]')
                                     IF json_type(item) = 'VARCHAR'], ','), '') AS worker_affinity
    FROM parsed
    WHERE op <> 'register' OR json_type(doc, '$.general') = 'OBJECT'
), stored AS (
    FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1
), states AS (
    SELECT cluster_id, uuid, 0::BIGINT AS turn, status, worker, weight, worker_affinity, last_ping, error,
           enabled <> 0 AS enabled, pid
    FROM stored FULL JOIN (SELECT DISTINCT cluster_id, uuid FROM asked) USING (cluster_id, uuid)
    UNION ALL
    SELECT s.cluster_id, s.uuid, a.turn,
           CASE WHEN act IN ('create', 'clear_error') THEN 'unassigned' WHEN act = 'assign' THEN 'waiting'
                WHEN act = 'set_status' THEN a.status WHEN act = 'delete' THEN NULL ELSE s.status END,
           CASE act WHEN 'create' THEN NULL WHEN 'assign' THEN a.worker ELSE s.worker END,
           CASE WHEN act IN ('create', 'register') THEN a.weight ELSE s.weight END,
           CASE WHEN act IN ('create', 'register') THEN a.worker_affinity ELSE s.worker_affinity END,
           CASE WHEN act IN ('create', 'assign', 'set_status', 'set_pid', 'clear_error') THEN a.ts ELSE s.last_ping END,
           CASE WHEN act IN ('create', 'clear_error') THEN NULL WHEN act = 'set_status' THEN a.error ELSE s.error END,
           CASE WHEN act = 'enable' THEN true WHEN act IN ('create', 'disable', 'stop', 'kill') THEN false
                ELSE s.enabled END,
           CASE act WHEN 'create' THEN NULL WHEN 'set_pid' THEN a.pid ELSE s.pid END
    FROM (
        SELECT s, a,
               CASE WHEN s.status IS NULL THEN CASE WHEN a.op = 'register' THEN 'create' END
                    WHEN a.op = 'set_status' AND a.status IS NULL THEN NULL
                    WHEN a.op = 'set_status' AND a.worker <> '' AND a.worker IS DISTINCT FROM s.worker THEN NULL
                    WHEN a.op = 'clear_error' AND s.status <> 'error' THEN NULL
                    WHEN a.op IN ('stop', 'kill') AND coalesce(s.worker, '') = '' THEN NULL
                    ELSE a.op END AS act
        FROM states s JOIN asked a ON a.cluster_id = s.cluster_id AND a.uuid = s.uuid AND a.turn = s.turn + 1
    )
)
SELECT * EXCLUDE (turn)
FROM (FROM states QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY turn DESC) = 1)
WHERE status IS NOT NULL
