WITH typed AS (
    SELECT line_id, cluster_id,
           CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS row_id,
           CASE WHEN json_type(doc, '$.uuid') = 'VARCHAR' THEN doc ->> '$.uuid' END AS uuid,
           CASE WHEN json_type(doc, '$.config') = 'VARCHAR' THEN doc ->> '$.config' END AS config,
           CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
           CASE WHEN json_type(doc, '$.worker') = 'VARCHAR' THEN doc ->> '$.worker' END AS worker,
           CASE WHEN json_type(doc, '$.worker_affinity') = 'VARCHAR'
                THEN doc ->> '$.worker_affinity' END AS worker_affinity,
           CASE WHEN json_type(doc, '$.error') = 'VARCHAR' THEN doc ->> '$.error' END AS error,
           CASE WHEN json_type(doc, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.weight')::DOUBLE END AS weight,
           CASE WHEN json_type(doc, '$.last_ping') LIKE '%BIGINT'
                THEN try_cast(doc ->> '$.last_ping' AS BIGINT) END AS last_ping
    FROM (SELECT DISTINCT *,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM dump_lines)
    WHERE table_name = 'jobs' AND doc IS NOT NULL
), checked AS (
    SELECT line_id, cluster_id, row_id, [
        CASE WHEN row_id IS NULL THEN 'id_missing' END,
        CASE WHEN uuid IS NULL THEN 'uuid_missing' END,
        CASE WHEN config IS NULL THEN 'config_missing' END,
        CASE WHEN status IS NULL THEN 'status_missing' END,
        CASE WHEN weight IS NULL THEN 'weight_missing' END,
        CASE WHEN last_ping IS NULL THEN 'last_ping_missing' END,
        CASE WHEN length(uuid) > 100 THEN 'uuid_too_long' END,
        CASE WHEN length(status) > 10 THEN 'status_too_long' END,
        CASE WHEN length(worker) > 100 THEN 'worker_too_long' END,
        CASE WHEN length(worker_affinity) > 200 THEN 'worker_affinity_too_long' END,
        CASE WHEN length(error) > 1000 THEN 'error_too_long' END,
        CASE WHEN count(row_id) OVER (PARTITION BY cluster_id, row_id) > 1 THEN 'duplicate_key' END] AS problems
    FROM typed
)
FROM (SELECT line_id, cluster_id, row_id, unnest(problems) AS problem FROM checked)
WHERE problem IS NOT NULL
