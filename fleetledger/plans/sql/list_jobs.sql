SELECT id, cluster_id, uuid, status, worker, weight, last_ping, pid, enabled <> 0 AS enabled,
       coalesce(array_to_string(names, ','), '') AS affinity, len(names)::INTEGER AS n_affinity
FROM (SELECT *, list_filter(string_split(coalesce(worker_affinity, ''), ','),
            lambda item: item <> '') AS names FROM jobs)
