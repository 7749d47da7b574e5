SELECT DISTINCT seq, cluster_id, uuid, worker, ts AS assigned_at, ts + INTERVAL 30 SECOND AS deadline
FROM job_requests a
WHERE op = 'assign' AND worker <> '' AND ts + INTERVAL 30 SECOND < (SELECT max(ts) FROM job_requests)
  AND NOT EXISTS (
      FROM job_requests r
      WHERE r.op = 'set_status' AND r.status = 'running'
        AND r.cluster_id = a.cluster_id AND r.uuid = a.uuid AND r.worker = a.worker
        AND r.ts BETWEEN a.ts AND a.ts + INTERVAL 30 SECOND)
