SELECT id, cluster_id, uuid AS job, worker, ts AS failed_at, error AS message
FROM (SELECT *, translate(error, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM job_history)
WHERE status = 'error' AND enabled = 1
  AND (text LIKE '%timeout%' OR text LIKE '%status 50_') AND text NOT LIKE '%will retry%'
