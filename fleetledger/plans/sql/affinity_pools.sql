WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT DISTINCT id, cluster_id,
           unnest(list_filter(string_split(coalesce(worker_affinity, ''), ','), lambda item: item <> '')) AS name
    FROM jobs
), links AS MATERIALIZED (
    SELECT DISTINCT a.cluster_id, a.name, b.name AS other FROM mentions a JOIN mentions b USING (id)
), reach AS (
    FROM links
    UNION
    SELECT r.cluster_id, r.name, l.other FROM reach r JOIN links l ON l.cluster_id = r.cluster_id AND l.name = r.other
), pools AS (
    SELECT cluster_id, name, min(other) AS pool FROM reach GROUP BY cluster_id, name
), sizes AS (
    SELECT cluster_id, pool, count(DISTINCT name) AS pool_size, count(DISTINCT id) AS pool_jobs
    FROM pools JOIN mentions USING (cluster_id, name)
    GROUP BY cluster_id, pool
)
SELECT cluster_id, name, pool, pool_size, pool_jobs FROM pools JOIN sizes USING (cluster_id, pool)
