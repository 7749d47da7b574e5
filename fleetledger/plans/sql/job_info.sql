WITH stored AS (
    FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1
), parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM stored)
)
SELECT seq, cluster_id, uuid,
       CASE WHEN id IS NULL THEN 'not_found' WHEN doc IS NULL THEN 'bad_config' ELSE 'ok' END AS outcome,
       status, worker, weight, error, pid, enabled <> 0 AS enabled,
       (epoch_us(last_ping) - ((epoch_us(last_ping) % 1000) + 1000) % 1000) // 1000 AS last_ping,
       CASE WHEN json_type(doc, '$.general.heartbeat') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.general.heartbeat' AS BIGINT) END AS heartbeat,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.spouts'), 0)::INTEGER END AS n_spouts,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_array_length(doc, '$.bolts'), 0)::INTEGER END AS n_bolts,
       CASE WHEN json_type(doc, '$.spouts[0].init.url') = 'VARCHAR'
            THEN doc ->> '$.spouts[0].init.url' END AS source_url
FROM (SELECT DISTINCT seq, cluster_id, uuid FROM job_requests WHERE op = 'info')
LEFT JOIN parsed USING (cluster_id, uuid)
