WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM job_requests)
), accepted AS (
    SELECT seq, cluster_id, uuid, ts, config,
           coalesce(CASE WHEN json_type(doc, '$.general.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                         THEN nullif((doc ->> '$.general.weight')::DOUBLE, 0) END, 1) AS weight,
           coalesce(array_to_string([json_extract_string(item, '$')
                                     FOR item IN json_extract(doc, '$.general.worker_affinity[*]')
                                     IF json_type(item) = 'VARCHAR'], ','), '') AS worker_affinity
    FROM parsed
    WHERE op = 'register' AND json_type(doc, '$.general') = 'OBJECT'
), asked AS (
    SELECT cluster_id, uuid, min(seq) AS first_seq, arg_min(ts, seq) AS first_ts, arg_max(config, seq) AS config,
           arg_max(weight, seq) AS weight, arg_max(worker_affinity, seq) AS worker_affinity
    FROM accepted
    GROUP BY cluster_id, uuid
)
SELECT id, cluster_id, uuid, coalesce(a.config, j.config) AS config, status, worker,
       coalesce(a.weight, j.weight) AS weight, coalesce(a.worker_affinity, j.worker_affinity) AS worker_affinity,
       last_ping, enabled <> 0 AS enabled, CASE WHEN first_seq IS NULL THEN 'kept' ELSE 'updated' END AS effect
FROM jobs j LEFT JOIN asked a USING (cluster_id, uuid)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY first_seq),
       cluster_id, uuid, config, 'unassigned', NULL, weight, worker_affinity, first_ts, false, 'inserted'
FROM asked ANTI JOIN jobs USING (cluster_id, uuid)
