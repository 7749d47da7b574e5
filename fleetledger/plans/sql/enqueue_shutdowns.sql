FROM messages
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM messages) + row_number() OVER (ORDER BY seq), cluster_id, name, 'shutdown',
       '{}', ts, ts + INTERVAL 60 SECOND
FROM (SELECT DISTINCT * FROM worker_requests WHERE op = 'shutdown')
