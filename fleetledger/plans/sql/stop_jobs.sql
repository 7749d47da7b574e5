WITH stored AS (
    FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1
), judged AS (
    SELECT seq, cluster_id, uuid, ts, op, nullif(worker, '') AS worker,
           CASE WHEN id IS NULL THEN 'not_found' WHEN stored.worker <> '' THEN 'sent' ELSE 'no_worker' END AS outcome
    FROM (SELECT DISTINCT seq, cluster_id, uuid, ts, op FROM job_requests WHERE op IN ('stop', 'kill'))
    LEFT JOIN stored USING (cluster_id, uuid)
)
SELECT seq, cluster_id, uuid, outcome, worker,
       CASE WHEN outcome = 'sent' THEN op || '_topology' END AS cmd,
       CASE WHEN outcome = 'sent' THEN json_object('uuid', uuid)::VARCHAR END AS content,
       CASE WHEN outcome = 'sent' THEN ts + INTERVAL 30 SECOND END AS valid_until,
       (SELECT min(h.ts) FROM heartbeats h
        WHERE h.kind = 'poll' AND h.cluster_id = r.cluster_id AND h.worker = r.worker
          AND h.ts BETWEEN r.ts AND r.ts + INTERVAL 30 SECOND) AS delivered_at
FROM judged r
