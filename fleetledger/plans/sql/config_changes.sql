WITH texts AS (
    SELECT cluster_id, uuid, NULL AS seq, arg_min(config, id) AS config FROM jobs GROUP BY cluster_id, uuid
    UNION
    SELECT cluster_id, uuid, seq, config FROM job_requests WHERE op = 'register'
), parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM texts)
), versions AS (
    SELECT cluster_id, uuid, seq, doc, lag(doc) OVER (PARTITION BY cluster_id, uuid ORDER BY seq NULLS FIRST) AS old_doc
    FROM parsed
    WHERE json_type(doc, '$.general') = 'OBJECT'
    QUALIFY old_doc IS NOT NULL
), lists AS (
    SELECT seq, cluster_id, uuid, side, kind,
           CASE kind WHEN 'spout' THEN json_extract(CASE side WHEN 'old' THEN old_doc ELSE doc END, '$.spouts[*]')
                     ELSE json_extract(CASE side WHEN 'old' THEN old_doc ELSE doc END, '$.bolts[*]') END AS parts
    FROM (SELECT *, unnest(['spout', 'bolt']) AS kind FROM (SELECT *, unnest(['old', 'new']) AS side FROM versions))
), named AS (
    SELECT *, part ->> '$.name' AS component,
           CASE WHEN json_type(part, '$.cmd') = 'VARCHAR' THEN part ->> '$.cmd' ELSE '' END AS cmd
    FROM (SELECT * EXCLUDE (parts), unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM lists)
    WHERE json_type(part, '$.name') = 'VARCHAR'
), compared AS (
    SELECT seq, kind, component, cluster_id, uuid,
           arg_min(cmd, place) FILTER (side = 'old') AS old_cmd, arg_min(cmd, place) FILTER (side = 'new') AS new_cmd
    FROM named
    GROUP BY ALL
)
SELECT seq, kind, component, cluster_id, uuid,
       CASE WHEN old_cmd IS NULL THEN 'added' WHEN new_cmd IS NULL THEN 'removed' ELSE 'replaced' END AS effect,
       old_cmd, new_cmd
FROM compared
WHERE old_cmd IS DISTINCT FROM new_cmd
