SELECT id, cluster_id, uuid, status, worker, weight FROM jobs WHERE NOT (enabled <> 0 AND status = 'running')
