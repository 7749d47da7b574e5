WITH stored AS (
    FROM workers QUALIFY row_number() OVER (PARTITION BY cluster_id, name ORDER BY id) = 1
), applied AS (
    SELECT seq, cluster_id, name, ts,
           coalesce(last_value(CASE op WHEN 'register' THEN 'alive' WHEN 'set_status' THEN arg END IGNORE NULLS)
                    OVER turns, w.status) AS status,
           coalesce(last_value(CASE op WHEN 'register' THEN '' WHEN 'set_lstatus' THEN arg END IGNORE NULLS)
                    OVER turns, w.lstatus) AS lstatus
    FROM (SELECT DISTINCT * FROM worker_requests) LEFT JOIN stored w USING (cluster_id, name)
    WHERE op = 'register' OR op IN ('set_status', 'set_lstatus') AND arg IS NOT NULL
    WINDOW turns AS (PARTITION BY cluster_id, name ORDER BY seq)
    QUALIFY w.id IS NOT NULL OR bool_or(op = 'register') OVER turns
)
SELECT seq, (SELECT coalesce(max(id), 0) FROM worker_history) + row_number() OVER (ORDER BY seq) AS id,
       cluster_id, ts, name, status, lstatus
FROM applied
