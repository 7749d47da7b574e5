WITH lines AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc,
           CASE table_name WHEN 'workers' THEN ['id', 'name', 'status', 'lstatus', 'last_ping']
                           WHEN 'worker_history' THEN ['id', 'name', 'status', 'lstatus', 'ts']
                           WHEN 'jobs' THEN ['id', 'uuid', 'config', 'status', 'weight', 'last_ping']
                           WHEN 'job_history' THEN ['id', 'uuid', 'status', 'weight', 'ts']
                           WHEN 'messages' THEN ['id', 'worker', 'cmd', 'content'] END AS required
    FROM (SELECT DISTINCT * FROM dump_lines)
), fields AS (
    SELECT line_id, field, list_contains(required, field) AS is_required,
           json_type(doc, '/' || field) AS kind, json_extract_string(doc, '/' || field) AS text
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM lines)
), faults AS (
    SELECT line_id, count(*) FILTER (is_required AND kind <> 'NULL') AS n_given,
           bool_or(is_required AND CASE
               WHEN field = 'id' THEN kind NOT LIKE '%BIGINT' OR try_cast(text AS BIGINT) IS NULL
               WHEN field IN ('ts', 'last_ping') THEN kind NOT LIKE '%BIGINT'
                    OR (try_cast(text AS BIGINT) BETWEEN -62135596800000 AND 253402300799999) IS NOT TRUE
               WHEN field = 'weight' THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               ELSE kind <> 'VARCHAR' END) AS bad_type,
           bool_or(kind = 'VARCHAR' AND length(text) > CASE
               WHEN field IN ('status', 'lstatus') THEN 10 WHEN field IN ('name', 'uuid', 'worker', 'cmd') THEN 100
               WHEN field = 'worker_affinity' THEN 200 WHEN field = 'error' THEN 1000 END) AS too_long
    FROM fields
    GROUP BY line_id
), checked AS (
    SELECT line_id, cluster_id, table_name,
           CASE WHEN required IS NULL THEN 'unknown_table' WHEN doc IS NULL THEN 'bad_json'
                WHEN coalesce(n_given, 0) < len(required) THEN 'missing' WHEN bad_type THEN 'bad_type'
                WHEN too_long THEN 'too_long' END AS fault,
           CASE WHEN fault IS NULL THEN try_cast(doc ->> '$.id' AS BIGINT) END AS row_id
    FROM lines LEFT JOIN faults USING (line_id)
)
SELECT line_id, cluster_id, table_name,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_id > min(line_id) OVER (PARTITION BY cluster_id, table_name, row_id) THEN 'duplicate_id'
            ELSE 'loaded' END AS outcome,
       row_id
FROM checked
