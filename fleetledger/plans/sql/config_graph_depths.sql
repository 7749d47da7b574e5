WITH RECURSIVE parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM jobs)
), parts AS MATERIALIZED (
    SELECT *, part ->> '$.name' AS name
    FROM (
        SELECT id, cluster_id, 'spout' AS kind, unnest(json_extract(doc, '$.spouts[*]')) AS part FROM parsed
        UNION ALL
        SELECT id, cluster_id, 'bolt', unnest(json_extract(doc, '$.bolts[*]')) FROM parsed
    )
    WHERE json_type(part, '$.name') = 'VARCHAR'
), nodes AS MATERIALIZED (
    SELECT id, cluster_id, name, max(kind) AS kind, count(*) OVER (PARTITION BY id) AS n_nodes
    FROM parts
    GROUP BY id, cluster_id, name
), edges AS MATERIALIZED (
    SELECT DISTINCT id, input ->> '$.source' AS source, name AS sink
    FROM (SELECT id, name, unnest(json_extract(part, '$.inputs[*]')) AS input FROM parts WHERE kind = 'bolt')
    WHERE json_type(input, '$.source') = 'VARCHAR'
), walks AS (
    SELECT id, name, 0 AS depth, n_nodes FROM nodes WHERE kind = 'spout'
    UNION
    SELECT w.id, e.sink, depth + 1, n_nodes FROM walks w JOIN edges e ON e.id = w.id AND e.source = w.name
    WHERE depth < n_nodes
), reach AS (
    FROM edges
    UNION
    SELECT r.id, r.source, e.sink FROM reach r JOIN edges e ON e.id = r.id AND e.source = r.sink
)
SELECT id AS job_id, name AS component, cluster_id, kind,
       (SELECT min(depth) FROM walks w WHERE w.id = n.id AND w.name = n.name) AS depth,
       EXISTS (FROM reach r WHERE r.id = n.id AND r.source = n.name AND r.sink = n.name) AS on_cycle
FROM nodes n
