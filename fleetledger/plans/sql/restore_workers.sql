WITH logged AS (
    SELECT cluster_id, name, min(id) AS first_id, arg_min(ts, id) AS first_ts,
           arg_max(status, id) AS status, arg_max(lstatus, id) AS lstatus
    FROM worker_history
    GROUP BY cluster_id, name
)
SELECT id, cluster_id, name, coalesce(h.status, w.status) AS status, coalesce(h.lstatus, w.lstatus) AS lstatus,
       last_ping, CASE WHEN first_id IS NULL THEN 'kept' ELSE 'updated' END AS effect
FROM workers w LEFT JOIN logged h USING (cluster_id, name)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM workers) + row_number() OVER (ORDER BY first_id),
       cluster_id, name, status, lstatus, first_ts, 'inserted'
FROM logged ANTI JOIN workers USING (cluster_id, name)
