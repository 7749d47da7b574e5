WITH listed AS (
    SELECT *, list_distinct(list_filter(string_split(coalesce(worker_affinity, ''), ','),
                lambda item: item <> '')) AS allowed
    FROM jobs
), counted AS (
    SELECT *,
           (SELECT count(DISTINCT name) FROM workers w
            WHERE w.cluster_id = j.cluster_id AND w.status = 'alive'
              AND list_contains(allowed, name))::INTEGER AS n_alive
    FROM listed j
    WHERE len(allowed) > 0
)
SELECT id, cluster_id, uuid, worker, len(allowed)::INTEGER AS n_allowed, n_alive,
       coalesce(status IN ('waiting', 'running') AND worker <> ''
         AND NOT list_contains(allowed, worker), false) AS misplaced,
       enabled <> 0 AND n_alive = 0 AS stranded
FROM counted
WHERE misplaced OR stranded
