SELECT id, cluster_id, uuid, worker, status AS old_status,
       CASE WHEN status = 'running'
             AND EXISTS (FROM workers w WHERE w.cluster_id = j.cluster_id AND w.name = j.worker AND w.status = 'dead')
            THEN 'unassigned' ELSE status END AS status
FROM jobs j
