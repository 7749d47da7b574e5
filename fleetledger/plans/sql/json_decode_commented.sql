WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM jobs)
)
SELECT id, cluster_id, uuid, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, '$.general.heartbeat') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.general.heartbeat' AS BIGINT) END AS heartbeat,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.spouts'), 0)::INTEGER END AS n_spouts,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.bolts'), 0)::INTEGER END AS n_bolts,
       CASE WHEN json_type(doc, '$.spouts[0].init.url') = 'VARCHAR'
            THEN doc ->> '$.spouts[0].init.url' END AS source_url
FROM parsed
