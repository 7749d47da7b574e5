SELECT id, cluster_id, uuid, array_to_string(names, ',') AS affinity,
       generate_subscripts(names, 1)::INTEGER AS place, unnest(names) AS name
FROM (SELECT *, list_filter(string_split(coalesce(worker_affinity, ''), ','),
            lambda item: item <> '') AS names FROM jobs)
