WITH edits AS (
    SELECT seq, cluster_id, row_id AS id, doc,
           CASE WHEN json_type(doc, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.weight')::DOUBLE END AS weight,
           CASE WHEN json_type(doc, '$.enabled') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.enabled' AS TINYINT)::INTEGER END AS enabled,
           CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error' END AS error,
           CASE WHEN json_type(doc, '$.pid') LIKE '%BIGINT' THEN try_cast(doc ->> '$.pid' AS INTEGER) END AS pid
    FROM (SELECT DISTINCT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM row_edits)
    WHERE table_name = 'jobs' AND op = 'update' AND doc IS NOT NULL
), given AS (
    SELECT cluster_id, id, count(*) AS n, arg_max(weight, seq) AS new_weight, arg_max(enabled, seq) AS new_enabled,
           arg_max([error], seq) FILTER (json_exists(doc, '$.error')) AS new_error,
           arg_max([pid], seq) FILTER (json_exists(doc, '$.pid')) AS new_pid
    FROM edits
    WHERE (weight IS NOT NULL OR NOT json_exists(doc, '$.weight'))
      AND (enabled IS NOT NULL OR NOT json_exists(doc, '$.enabled'))
      AND (error IS NOT NULL OR coalesce(json_type(doc, '$.error'), 'NULL') = 'NULL')
      AND (pid IS NOT NULL OR coalesce(json_type(doc, '$.pid'), 'NULL') = 'NULL')
    GROUP BY cluster_id, id
)
SELECT id, cluster_id, uuid, coalesce(new_weight, weight) AS weight, coalesce(new_enabled, enabled) AS enabled,
       coalesce(new_error, [error])[1] AS error, coalesce(new_pid, [pid])[1] AS pid, coalesce(n, 0) AS n_applied
FROM jobs LEFT JOIN given USING (cluster_id, id)
