WITH deaths AS MATERIALIZED (
    FROM worker_history
    QUALIFY status = 'dead' AND lag(status) OVER (PARTITION BY cluster_id, name ORDER BY ts, id) IS DISTINCT FROM 'dead'
), flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY cluster_id ORDER BY ts, id) + INTERVAL 120 SECOND AS after_pause
    FROM deaths
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cluster_id ORDER BY ts, id) AS incident FROM flagged
), incidents AS (
    SELECT cluster_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_deaths,
           count(DISTINCT name) AS n_workers
    FROM numbered
    GROUP BY cluster_id, incident
    HAVING n_workers >= 3
), sized AS (
    SELECT *, (SELECT count(DISTINCT name) FROM worker_history h
            WHERE h.cluster_id = i.cluster_id AND ts <= ended_at) AS n_known
    FROM incidents i
)
SELECT *, n_workers / n_known AS share FROM sized
