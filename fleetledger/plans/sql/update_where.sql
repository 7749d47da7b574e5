SELECT id, cluster_id, uuid, CASE WHEN hit THEN 'unassigned' ELSE status END AS status,
       CASE WHEN NOT hit THEN worker END AS worker, CASE WHEN hit THEN 0 ELSE enabled::INTEGER END AS enabled,
       CASE WHEN NOT hit THEN pid END AS pid, error, last_ping, hit AS "matched"
FROM (SELECT *, coalesce(status = 'error' AND last_ping < TIMESTAMP '2025-02-28' AND pid > 0, false) AS hit FROM jobs)
