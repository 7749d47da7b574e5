SELECT id, row_number() OVER (ORDER BY cluster_id, worker NULLS FIRST, ts DESC, id DESC) AS sort_pos,
       cluster_id, worker, ts, uuid, status
FROM job_history
