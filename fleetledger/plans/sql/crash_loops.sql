WITH failures AS (
    FROM job_history
    QUALIFY status = 'error' AND lag(status) OVER (PARTITION BY cluster_id, uuid ORDER BY ts, id)
            IS DISTINCT FROM 'error'
), flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY cluster_id, uuid ORDER BY ts, id) + INTERVAL 300 SECOND AS after_pause
    FROM failures
), spells AS (
    SELECT *, count(*) FILTER (after_pause) OVER log AS spell, row_number() OVER log AS place
    FROM flagged
    WINDOW log AS (PARTITION BY cluster_id, uuid ORDER BY ts, id)
)
SELECT arg_min(id, place) AS first_id, cluster_id, uuid, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS n_failures, count(DISTINCT worker) AS n_workers, arg_max_null(error, place) AS last_error
FROM spells
GROUP BY cluster_id, uuid, spell
HAVING count(*) >= 3
