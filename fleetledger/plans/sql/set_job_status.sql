WITH reports AS (
    SELECT DISTINCT j.id, seq, r.status, r.error, ts, coalesce(r.worker, '') IN ('', j.worker) AS accepted
    FROM job_requests r JOIN jobs j USING (cluster_id, uuid)
    WHERE op = 'set_status' AND r.status IS NOT NULL
), totals AS (
    SELECT id, count(*) AS n, count(*) FILTER (accepted) AS n_ok,
           arg_max({'status': status, 'error': error, 'ts': ts}, seq) FILTER (accepted) AS last
    FROM reports
    GROUP BY id
)
SELECT id, cluster_id, uuid, coalesce(last.status, status) AS status, worker,
       CASE WHEN last IS NULL THEN error ELSE last.error END AS error, coalesce(last.ts, last_ping) AS last_ping,
       coalesce(n_ok, 0) AS n_accepted, coalesce(n - n_ok, 0) AS n_refused
FROM jobs LEFT JOIN totals USING (id)
