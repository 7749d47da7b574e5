WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM jobs)
), parts AS (
    SELECT id, cluster_id, status, 'spout' AS kind, unnest(json_extract(doc, '$.spouts[*]')) AS part FROM parsed
    UNION ALL
    SELECT id, cluster_id, status, 'bolt', unnest(json_extract(doc, '$.bolts[*]')) FROM parsed
)
SELECT kind,
       CASE WHEN json_type(part, '$.type') = 'VARCHAR' THEN part ->> '$.type' ELSE '' END AS comp_type,
       CASE WHEN json_type(part, '$.cmd') = 'VARCHAR' THEN part ->> '$.cmd' ELSE '' END AS cmd,
       count(*) AS n_components, count(DISTINCT id) AS n_jobs,
       count(DISTINCT id) FILTER (status = 'running') AS n_running, count(DISTINCT cluster_id) AS n_clusters
FROM parts
WHERE json_type(part) = 'OBJECT'
GROUP BY ALL
