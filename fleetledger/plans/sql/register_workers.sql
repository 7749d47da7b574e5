WITH asked AS (
    SELECT cluster_id, name, min(seq) AS first_seq, arg_max(ts, seq) AS ts
    FROM worker_requests
    WHERE op = 'register'
    GROUP BY cluster_id, name
)
SELECT w.id, cluster_id, name,
       CASE WHEN a.ts IS NULL THEN w.status ELSE 'alive' END AS status,
       CASE WHEN a.ts IS NULL THEN w.lstatus ELSE '' END AS lstatus,
       coalesce(a.ts, w.last_ping) AS last_ping,
       CASE WHEN a.ts IS NULL THEN 'kept' ELSE 'updated' END AS effect
FROM workers w LEFT JOIN asked a USING (cluster_id, name)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM workers) + row_number() OVER (ORDER BY first_seq),
       cluster_id, name, 'alive', '', ts, 'inserted'
FROM asked ANTI JOIN workers USING (cluster_id, name)
