-- Steps through each cluster's calls one by one, with its names, candidates and leaders as lists.
WITH RECURSIVE asked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY seq) AS turn
    FROM (SELECT DISTINCT * FROM worker_requests WHERE op IN ('register', 'set_lstatus', 'announce', 'check'))
), stored AS (
    FROM workers QUALIFY row_number() OVER (PARTITION BY cluster_id, name ORDER BY id) = 1
), states AS (
    SELECT cluster_id, 0::BIGINT AS turn, false AS won,
           coalesce(list(name) FILTER (name IS NOT NULL), []) AS names,
           coalesce(list(name) FILTER (lstatus = 'candidate'), []) AS candidates,
           coalesce(list(name) FILTER (lstatus = 'leader'), []) AS leaders
    FROM (SELECT DISTINCT cluster_id FROM asked) LEFT JOIN stored USING (cluster_id)
    GROUP BY cluster_id
    UNION ALL
    SELECT cluster_id, turn, wins,
           CASE WHEN op = 'register' THEN list_distinct(list_append(names, name)) ELSE names END,
           CASE WHEN wins THEN [] WHEN becomes IS NULL THEN candidates
                WHEN becomes = 'candidate' THEN list_distinct(list_append(candidates, name))
                ELSE list_filter(candidates, lambda other: other <> name) END,
           CASE WHEN wins THEN [name] WHEN becomes IS NULL THEN leaders
                WHEN becomes = 'leader' THEN list_distinct(list_append(leaders, name))
                ELSE list_filter(leaders, lambda other: other <> name) END
    FROM (
        SELECT a.cluster_id, a.turn, op, name, names, candidates, leaders,
               op = 'check' AND len(leaders) = 0 AND list_max(candidates) IS NOT DISTINCT FROM name AS wins,
               CASE WHEN op IN ('register', 'check') THEN ''
                    WHEN NOT list_contains(names, name) THEN NULL
                    WHEN op = 'set_lstatus' THEN arg
                    WHEN len(leaders) = 0 THEN 'candidate' END AS becomes
        FROM states s JOIN asked a ON a.cluster_id = s.cluster_id AND a.turn = s.turn + 1
    )
)
SELECT seq, cluster_id, name, won, len(leaders) AS n_leaders
FROM asked JOIN states USING (cluster_id, turn)
WHERE op = 'check'
