WITH records AS (
    SELECT seq, cluster_id,
           epoch_ms(CASE WHEN json_type(doc, '$.ts') LIKE '%BIGINT' THEN try_cast(doc ->> '$.ts' AS BIGINT) END) AS ts,
           CASE WHEN json_type(doc, '$.uuid') = 'VARCHAR' THEN doc ->> '$.uuid' END AS uuid,
           CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
           CASE WHEN json_type(doc, '$.worker') = 'VARCHAR' THEN doc ->> '$.worker' END AS worker,
           CASE WHEN json_type(doc, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.weight')::DOUBLE END AS weight,
           CASE WHEN json_type(doc, '$.worker_affinity') = 'VARCHAR'
                THEN doc ->> '$.worker_affinity' END AS worker_affinity,
           CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error' END AS error,
           CASE WHEN json_type(doc, '$.enabled') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.enabled' AS TINYINT)::INTEGER END AS enabled,
           CASE WHEN json_type(doc, '$.pid') LIKE '%BIGINT' THEN try_cast(doc ->> '$.pid' AS INTEGER) END AS pid
    FROM (SELECT DISTINCT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM row_edits)
    WHERE table_name = 'job_history' AND op = 'insert'
)
FROM job_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM job_history) + row_number() OVER (ORDER BY seq), * EXCLUDE (seq)
FROM records
WHERE ts IS NOT NULL AND uuid IS NOT NULL AND status IS NOT NULL AND weight IS NOT NULL AND enabled IS NOT NULL
