WITH spells AS (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY cluster_id, uuid ORDER BY ts, id), TIMESTAMP '2025-03-01') AS ends
    FROM job_history
    WHERE ts < TIMESTAMP '2025-03-01'
    QUALIFY status = 'running' AND worker <> '' AND ends > ts
), loaded AS (
    SELECT *, (epoch_us(ends) - epoch_us(ts)) / 1e6 AS seconds,
           (SELECT count(*) FROM spells o
            WHERE o.cluster_id = s.cluster_id AND o.worker = s.worker AND o.ts <= s.ts AND s.ts < o.ends) AS n_running
    FROM spells s
)
SELECT cluster_id, worker, max(n_running) AS peak_jobs, first(ts ORDER BY n_running DESC, ts) AS peak_at,
       count(DISTINCT uuid) AS n_jobs, sum(seconds) AS job_seconds, sum(seconds * weight) AS weight_seconds
FROM loaded
GROUP BY cluster_id, worker
