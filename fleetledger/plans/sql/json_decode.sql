WITH items AS (
    SELECT id, cluster_id, worker, cmd,
           unnest(list_append(json_extract(doc, '$.targets[*]'), json_extract(doc, '$.uuid'))) AS item
    FROM (SELECT *, CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc FROM messages)
)
SELECT DISTINCT id, cluster_id, worker, cmd, item ->> '$' AS uuid FROM items WHERE json_type(item) = 'VARCHAR'
