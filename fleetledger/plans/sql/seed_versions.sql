SELECT cluster_id, name, coalesce(s.value, '0') AS value, s.value IS NULL AS inserted,
       (coalesce(offers, 0) - inserted::INTEGER)::BIGINT AS n_ignored
FROM cluster_settings s
FULL JOIN (SELECT DISTINCT cluster_id, 'db_version' AS name, 1 AS offers FROM workers) USING (cluster_id, name)
