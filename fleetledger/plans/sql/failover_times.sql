WITH deaths AS MATERIALIZED (
    FROM worker_history
    QUALIFY status = 'dead' AND lag(status) OVER (PARTITION BY cluster_id, name ORDER BY ts, id) IS DISTINCT FROM 'dead'
), spells AS (
    SELECT *, lead(ts) OVER (PARTITION BY cluster_id, uuid ORDER BY ts, id) AS ends
    FROM job_history
    QUALIFY status = 'running'
), hits AS (
    SELECT d.id AS death_id, uuid, d.cluster_id, worker, d.ts AS died_at
    FROM deaths d JOIN spells s ON s.cluster_id = d.cluster_id AND s.worker = d.name
    WHERE s.ts < d.ts AND (ends IS NULL OR d.ts <= ends)
), first_runs AS (
    SELECT cluster_id, uuid, ts, arg_min_null(worker, id) AS worker FROM spells GROUP BY cluster_id, uuid, ts
)
SELECT h.*, r.ts AS resumed_at, r.worker AS resumed_on, (epoch_us(r.ts) - epoch_us(died_at)) / 1e6 AS failover_s
FROM hits h ASOF LEFT JOIN first_runs r ON r.cluster_id = h.cluster_id AND r.uuid = h.uuid AND died_at <= r.ts
