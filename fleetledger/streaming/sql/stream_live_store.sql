-- Steps through each subject's requests one by one. A null status means that the worker or job does not exist.
WITH RECURSIVE worker_calls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, name ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM worker_requests)
    WHERE op IN ('register', 'delete') OR op IN ('set_status', 'set_lstatus') AND arg IS NOT NULL
), worker_states AS (
    SELECT cluster_id, name, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, NULL::VARCHAR AS op,
           status, lstatus
    FROM (FROM workers QUALIFY row_number() OVER (PARTITION BY cluster_id, name ORDER BY id) = 1)
    FULL JOIN (SELECT DISTINCT cluster_id, name FROM worker_calls) USING (cluster_id, name)
    UNION ALL
    SELECT s.cluster_id, s.name, a.turn, a.seq, a.ts, a.op,
           CASE WHEN a.op = 'register' THEN 'alive'
                WHEN s.status IS NULL OR a.op = 'delete' AND s.status = 'unloaded' THEN NULL
                WHEN a.op = 'set_status' THEN arg
                ELSE s.status END,
           CASE a.op WHEN 'register' THEN '' WHEN 'set_lstatus' THEN arg ELSE s.lstatus END
    FROM worker_states s JOIN worker_calls a ON a.cluster_id = s.cluster_id AND a.name = s.name AND a.turn = s.turn + 1
), parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM (SELECT DISTINCT * FROM job_requests))
), job_calls AS MATERIALIZED (
    SELECT seq, cluster_id, uuid, ts, op, worker, status, error, pid,
           row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY seq) AS turn,
           coalesce(CASE WHEN json_type(doc, '$.general.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN nullif((doc ->> '$.general.weight')::DOUBLE, 0) END, 1) AS weight,
           coalesce(array_to_string([json_extract_string(item, '$')
                                     FOR item IN json_extract(doc, '$.general.worker_affinity[*]')
                                     IF json_type(item) = 'VARCHAR'], ','), '') AS worker_affinity
    FROM parsed
    WHERE op <> 'info' AND (op <> 'register' OR json_type(doc, '$.general') = 'OBJECT')
), job_states AS (
    SELECT cluster_id, uuid, 0::BIGINT AS turn, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, NULL::VARCHAR AS done,
           status, worker, weight, worker_affinity, error, enabled <> 0 AS enabled, pid
    FROM (FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1)
    FULL JOIN (SELECT DISTINCT cluster_id, uuid FROM job_calls) USING (cluster_id, uuid)
    UNION ALL
    SELECT s.cluster_id, s.uuid, a.turn, a.seq, a.ts, act,
           CASE WHEN act IN ('create', 'clear_error') THEN 'unassigned' WHEN act = 'assign' THEN 'waiting'
                WHEN act = 'set_status' THEN a.status WHEN act = 'delete' THEN NULL ELSE s.status END,
           CASE act WHEN 'create' THEN NULL WHEN 'assign' THEN a.worker ELSE s.worker END,
           CASE WHEN act IN ('create', 'register') THEN a.weight ELSE s.weight END,
           CASE WHEN act IN ('create', 'register') THEN a.worker_affinity ELSE s.worker_affinity END,
           CASE WHEN act IN ('create', 'clear_error') THEN NULL WHEN act = 'set_status' THEN a.error ELSE s.error END,
           CASE WHEN act = 'enable' THEN true WHEN act IN ('create', 'disable', 'stop', 'kill') THEN false
                ELSE s.enabled END,
           CASE act WHEN 'create' THEN NULL WHEN 'set_pid' THEN a.pid ELSE s.pid END
    FROM (
        SELECT s, a,
               CASE WHEN s.status IS NULL THEN CASE WHEN a.op = 'register' THEN 'create' END
                    WHEN a.op = 'set_status' AND a.status IS NULL THEN NULL
                    WHEN a.op = 'set_status' AND a.worker <> '' AND a.worker IS DISTINCT FROM s.worker THEN 'refuse'
                    WHEN a.op = 'clear_error' AND s.status <> 'error' THEN NULL
                    WHEN a.op IN ('stop', 'kill') AND coalesce(s.worker, '') = '' THEN NULL
                    WHEN a.op IN ('register', 'assign', 'set_status', 'set_pid', 'enable', 'disable', 'clear_error',
                                  'stop', 'kill', 'delete') THEN a.op END AS act
        FROM job_states s JOIN job_calls a ON a.cluster_id = s.cluster_id AND a.uuid = s.uuid AND a.turn = s.turn + 1
    )
), queue AS (
    SELECT cluster_id, worker AS name FROM messages
    UNION ALL
    SELECT cluster_id, worker FROM (SELECT DISTINCT * FROM message_sends)
    WHERE cmd IS NOT NULL AND epoch_us(ts) + 1000 * valid_msec::HUGEINT BETWEEN -62135596800000000 AND 253402300799999999
    UNION ALL
    SELECT cluster_id, name FROM (SELECT DISTINCT * FROM worker_requests) WHERE op = 'shutdown'
    UNION ALL
    SELECT cluster_id, worker FROM job_states WHERE done IN ('stop', 'kill')
), worker_log AS (
    SELECT id, cluster_id, name, ts, status, lstatus FROM worker_history
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM worker_history) + row_number() OVER (ORDER BY seq),
           cluster_id, name, ts, status, lstatus
    FROM worker_states WHERE op <> 'delete' AND status IS NOT NULL
), job_log AS (
    SELECT id, cluster_id, uuid, ts, status, worker, weight, worker_affinity, error, enabled <> 0 AS enabled, pid
    FROM job_history
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM job_history) + row_number() OVER (ORDER BY seq),
           cluster_id, uuid, ts, status, worker, weight, worker_affinity, error, enabled, pid
    FROM job_states WHERE done <> 'delete'
)
SELECT 'worker' AS kind, id, cluster_id, name AS subject, ts, status, lstatus, NULL::VARCHAR AS worker,
       NULL::DOUBLE AS weight, NULL::VARCHAR AS worker_affinity, NULL::VARCHAR AS error, NULL::BOOLEAN AS enabled,
       NULL::INTEGER AS pid, current_status, coalesce(n_queued, 0) AS n_queued
FROM worker_log
LEFT JOIN (SELECT cluster_id, name, arg_max_null(status, turn) AS current_status FROM worker_states GROUP BY ALL)
     USING (cluster_id, name)
LEFT JOIN (SELECT cluster_id, name, count(*) AS n_queued FROM queue GROUP BY ALL) USING (cluster_id, name)
UNION ALL
SELECT 'job', id, cluster_id, uuid, ts, status, NULL, worker, weight, worker_affinity, error, enabled, pid,
       current_status, NULL
FROM job_log
LEFT JOIN (SELECT cluster_id, uuid, arg_max_null(status, turn) AS current_status FROM job_states GROUP BY ALL)
     USING (cluster_id, uuid)
