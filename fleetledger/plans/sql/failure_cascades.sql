WITH RECURSIVE deaths AS MATERIALIZED (
    FROM worker_history
    QUALIFY status = 'dead' AND lag(status) OVER (PARTITION BY cluster_id, name ORDER BY ts, id) IS DISTINCT FROM 'dead'
), moves AS (
    SELECT cluster_id, ts, lag(worker) OVER (PARTITION BY cluster_id, uuid ORDER BY ts, id) AS giver, worker AS taker
    FROM job_history
    QUALIFY giver <> taker
), links AS MATERIALIZED (
    SELECT b.id, first(a.id ORDER BY a.ts DESC, a.id DESC) AS parent_id
    FROM moves m
    JOIN deaths a ON a.cluster_id = m.cluster_id AND a.name = giver AND a.ts <= m.ts
      AND m.ts < a.ts + INTERVAL 600 SECOND
    JOIN deaths b ON b.cluster_id = m.cluster_id AND b.name = taker AND m.ts < b.ts
      AND b.ts <= a.ts + INTERVAL 600 SECOND
    GROUP BY b.id
), trees AS (
    SELECT id, id AS root_id, 0 AS depth FROM deaths ANTI JOIN links USING (id)
    UNION ALL
    SELECT l.id, root_id, depth + 1 FROM trees t JOIN links l ON l.parent_id = t.id
)
SELECT id AS death_id, cluster_id, name, ts AS died_at, parent_id, root_id, depth,
       count(*) OVER (PARTITION BY root_id) AS cascade_size
FROM deaths JOIN trees USING (id) LEFT JOIN links USING (id)
