SELECT cluster_id, worker, id, cmd, content, created,
       CASE WHEN json_type(doc, '$.uuid') = 'VARCHAR' THEN doc ->> '$.uuid' END AS job_uuid,
       count(*) OVER (PARTITION BY cluster_id, worker) - 1 AS n_behind
FROM (SELECT *, CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc FROM messages)
WHERE valid_until >= TIMESTAMP '2025-03-01'
QUALIFY row_number() OVER (PARTITION BY cluster_id, worker ORDER BY id) = 1
