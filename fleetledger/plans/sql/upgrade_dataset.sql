WITH lines AS (
    SELECT DISTINCT line_id, cluster_id, table_name,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc,
           CASE WHEN value IS NULL THEN 0 WHEN regexp_full_match(value, '[0-9]{1,9}')
                THEN value::INTEGER END AS from_version,
           CASE WHEN table_name LIKE 'worker%' THEN '/name' WHEN table_name LIKE 'job%'
                THEN '/uuid' ELSE '/worker' END AS who,
           CASE WHEN table_name LIKE '%history' THEN '/ts' WHEN table_name = 'messages' THEN '/created'
                ELSE '/last_ping' END AS moment
    FROM dump_lines LEFT JOIN (FROM cluster_settings WHERE name = 'db_version') USING (cluster_id)
    WHERE table_name IN ('workers', 'worker_history', 'jobs', 'job_history', 'messages')
)
SELECT line_id, cluster_id, table_name, from_version,
       CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS row_id,
       CASE WHEN json_type(doc, who) = 'VARCHAR' THEN doc ->> who END AS subject,
       CASE WHEN json_type(doc, moment) LIKE '%BIGINT' THEN epoch_ms(try_cast(doc ->> moment AS BIGINT)) END AS ts,
       CASE WHEN table_name NOT LIKE 'job%' THEN NULL
            WHEN json_type(doc, '$.enabled') = 'BOOLEAN' THEN (doc ->> '$.enabled') = 'true'
            WHEN json_type(doc, '$.enabled') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc ->> '$.enabled')::DOUBLE <> 0
            WHEN from_version < 4 THEN false END AS enabled,
       CASE WHEN table_name LIKE 'job%' AND from_version >= 15 AND json_type(doc, '$.pid') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.pid' AS INTEGER) END AS pid
FROM lines
WHERE doc IS NOT NULL AND from_version <= 17 AND (table_name <> 'messages' OR from_version >= 14)
