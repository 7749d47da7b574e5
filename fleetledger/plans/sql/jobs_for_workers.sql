SELECT id, cluster_id, worker, uuid, status, weight, last_ping, pid, enabled <> 0 AS enabled,
       coalesce(array_to_string(names, ','), '') AS affinity
FROM (SELECT *, list_filter(string_split(coalesce(worker_affinity, ''), ','),
            lambda item: item <> '') AS names FROM jobs) j
WHERE EXISTS (FROM worker_requests r WHERE r.op = 'list_jobs' AND r.cluster_id = j.cluster_id AND r.name = j.worker)
