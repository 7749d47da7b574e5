SELECT id, cluster_id, uuid, status, worker, weight FROM jobs WHERE pid IS NULL AND worker IS NOT NULL
