WITH leading_spells AS (
    SELECT *, lead(ts) OVER (PARTITION BY cluster_id, name ORDER BY ts, id) AS ends
    FROM worker_history
    QUALIFY status = 'alive' AND lstatus = 'leader'
), counted AS (
    SELECT *,
           (SELECT count(*) FROM leading_spells s
            WHERE s.cluster_id = i.cluster_id AND s.ts <= i.ts AND (s.ends IS NULL OR i.ts < s.ends)) AS leaders
    FROM (SELECT DISTINCT cluster_id, ts FROM worker_history) i
), starts AS (
    FROM counted QUALIFY least(leaders, 2)
            IS DISTINCT FROM lag(least(leaders, 2)) OVER (PARTITION BY cluster_id ORDER BY ts)
), faults AS (
    SELECT *, lead(ts) OVER (PARTITION BY cluster_id ORDER BY ts) AS ended_at FROM starts QUALIFY leaders <> 1
)
SELECT cluster_id, ts AS started_at, CASE WHEN leaders = 0 THEN 'leaderless' ELSE 'split' END AS fault, ended_at,
       (SELECT max(c.leaders) FROM counted c
        WHERE c.cluster_id = f.cluster_id AND c.ts >= f.ts AND (ended_at IS NULL OR c.ts < ended_at)) AS max_leaders
FROM faults f
