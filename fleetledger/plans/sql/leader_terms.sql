WITH starts AS (
    FROM worker_history
    QUALIFY (lstatus = 'leader')
            IS DISTINCT FROM lag(lstatus = 'leader') OVER (PARTITION BY cluster_id, name ORDER BY ts, id)
), terms AS (
    SELECT *, lead(ts) OVER runs AS ended_at, lead(status) OVER runs AS end_status
    FROM starts
    WINDOW runs AS (PARTITION BY cluster_id, name ORDER BY ts, id)
    QUALIFY lstatus = 'leader'
)
SELECT id AS first_id, cluster_id, name, row_number() OVER succession AS term_no, ts AS started_at,
       ended_at, end_status,
       lag(name) OVER succession AS previous_leader
FROM terms
WINDOW succession AS (PARTITION BY cluster_id ORDER BY ts, id)
