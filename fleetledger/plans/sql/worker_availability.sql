WITH spells AS (
    SELECT *, lead(ts) OVER log AS ends, status = 'dead' AND lag(status) OVER log IS DISTINCT FROM 'dead' AS dies
    FROM worker_history
    WINDOW log AS (PARTITION BY cluster_id, name ORDER BY ts, id)
), days AS (
    SELECT dawn, dawn + INTERVAL 1 DAY AS dusk
    FROM (SELECT unnest(generate_series(TIMESTAMP '2025-02-01', TIMESTAMP '2025-02-28', INTERVAL 1 DAY)) AS dawn)
), pieces AS (
    SELECT *, greatest(epoch_us(least(ends, dusk)) - epoch_us(greatest(ts, dawn)), 0) AS micros
    FROM spells JOIN days ON ts < dusk
)
SELECT cluster_id, name, dawn::DATE AS log_day, sum(micros) / 1e6 AS known_s,
       coalesce(sum(micros) FILTER (status = 'alive'), 0) / 1e6 AS alive_s, alive_s / known_s AS availability,
       count(*) FILTER (dies AND ts >= dawn) AS n_deaths
FROM pieces
GROUP BY cluster_id, name, dawn
