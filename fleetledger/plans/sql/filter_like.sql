SELECT id, cluster_id, uuid, status, worker, weight
FROM (SELECT *, translate(uuid, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM jobs)
WHERE text LIKE '%.ingest._%' AND text NOT LIKE 'billing%'
