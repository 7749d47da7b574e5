WITH stored AS (
    FROM jobs QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id) = 1
), logged AS (
    FROM job_history QUALIFY row_number() OVER (PARTITION BY cluster_id, uuid ORDER BY id DESC) = 1
), compared AS (
    SELECT cluster_id, uuid,
           CASE WHEN h.id IS NULL THEN 'no_history' WHEN j.id IS NULL THEN 'deleted' ELSE 'drift' END AS finding,
           j.id AS job_id, h.id AS history_id,
           CASE WHEN finding = 'drift' THEN concat_ws(',',
               CASE WHEN j.status <> h.status THEN 'status' END,
               CASE WHEN j.worker IS DISTINCT FROM h.worker THEN 'worker' END,
               CASE WHEN j.weight <> h.weight THEN 'weight' END,
               CASE WHEN j.worker_affinity IS DISTINCT FROM h.worker_affinity THEN 'worker_affinity' END,
               CASE WHEN j.error IS DISTINCT FROM h.error THEN 'error' END,
               CASE WHEN (j.enabled = 0) <> (h.enabled = 0) THEN 'enabled' END,
               CASE WHEN j.pid IS DISTINCT FROM h.pid THEN 'pid' END) END AS differs
    FROM stored j FULL JOIN logged h USING (cluster_id, uuid)
)
FROM compared WHERE differs IS DISTINCT FROM ''
