SELECT id, cluster_id, worker AS name, cmd, content AS data, created, valid_until, doc IS NOT NULL AS readable,
       CASE WHEN json_type(doc, '$.uuid') = 'VARCHAR' THEN doc ->> '$.uuid' END AS job_uuid,
       CASE WHEN json_type(doc, '$.reason') = 'VARCHAR' THEN doc ->> '$.reason' END AS reason,
       CASE WHEN json_type(doc, '$.grace_sec') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.grace_sec' AS BIGINT) END AS grace_sec,
       CASE WHEN json_type(doc, '$.targets') = 'ARRAY'
            THEN json_array_length(doc, '$.targets')::INTEGER END AS n_targets
FROM (SELECT *, CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc FROM messages)
