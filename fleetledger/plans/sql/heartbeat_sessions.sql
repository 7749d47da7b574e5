WITH gaps AS (
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY cluster_id, worker ORDER BY ts, seq))) / 1e6 AS gap_s
    FROM (SELECT DISTINCT * FROM heartbeats)
), numbered AS (
    SELECT *, count(*) FILTER (gap_s > 30) OVER (PARTITION BY cluster_id, worker ORDER BY ts, seq) AS session FROM gaps
)
SELECT cluster_id, worker, min(ts) AS started_at, max(ts) AS last_seen, count(*) AS n_beats,
       count(*) FILTER (kind = 'poll') AS n_polls, coalesce(max(gap_s) FILTER (gap_s <= 30), 0) AS max_gap_s
FROM numbered
GROUP BY cluster_id, worker, session
