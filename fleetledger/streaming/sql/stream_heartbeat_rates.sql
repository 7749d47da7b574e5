SELECT cluster_id, date_trunc('minute', ts) AS window_start, count(*) AS n_beats,
       count(*) FILTER (kind = 'poll') AS n_polls, count(DISTINCT worker) AS n_workers
FROM (SELECT DISTINCT * FROM heartbeats)
GROUP BY ALL
