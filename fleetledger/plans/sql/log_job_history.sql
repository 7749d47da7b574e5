-- A value that may be set to null is wrapped in a list, which tells it apart from "not set".
WITH stored AS (
    FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1
), owned AS (
    SELECT r.*, j,
           coalesce(last_value(CASE WHEN op = 'assign' THEN [r.worker] END IGNORE NULLS)
                    OVER (PARTITION BY cluster_id, uuid ORDER BY seq), [j.worker])[1] AS owner
    FROM (SELECT DISTINCT * FROM job_requests) r JOIN stored j USING (cluster_id, uuid)
    WHERE op IN ('assign', 'set_pid', 'enable', 'disable') OR op = 'set_status' AND r.status IS NOT NULL
), judged AS (
    SELECT *, op = 'set_status' AND (coalesce(worker, '') = '' OR worker = owner) AS reports FROM owned
)
SELECT seq, (SELECT coalesce(max(id), 0) FROM job_history) + row_number() OVER (ORDER BY seq) AS id,
       cluster_id, ts, uuid,
       coalesce(last_value(CASE WHEN op = 'assign' THEN 'waiting' WHEN reports THEN status END IGNORE NULLS) OVER turns,
                j.status) AS status,
       owner AS worker, j.weight, j.worker_affinity,
       coalesce(last_value(CASE WHEN reports THEN [error] END IGNORE NULLS) OVER turns, [j.error])[1] AS error,
       coalesce(last_value(CASE op WHEN 'enable' THEN true WHEN 'disable' THEN false END IGNORE NULLS) OVER turns,
                j.enabled <> 0) AS enabled,
       coalesce(last_value(CASE WHEN op = 'set_pid' THEN [pid] END IGNORE NULLS) OVER turns, [j.pid])[1] AS pid
FROM judged
WINDOW turns AS (PARTITION BY cluster_id, uuid ORDER BY seq)
