SELECT id, cluster_id, uuid, CASE WHEN weight = 0 THEN 1 ELSE weight END AS weight, enabled <> 0 AS enabled,
       replace(coalesce(worker_affinity, ''), ',', '') <> '' AS restricted
FROM jobs
