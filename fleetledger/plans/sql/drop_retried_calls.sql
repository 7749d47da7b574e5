WITH calls AS (
    SELECT 'worker_requests' AS feed, seq, cluster_id, ts, dense_rank() OVER (ORDER BY cluster_id, name, op, arg) AS call
    FROM worker_requests
    UNION
    SELECT 'job_requests', seq, cluster_id, ts,
           dense_rank() OVER (ORDER BY cluster_id, uuid, op, worker, status, error, pid, config)
    FROM job_requests
    UNION
    SELECT 'message_sends', seq, cluster_id, ts, dense_rank() OVER (ORDER BY cluster_id, worker, cmd, payload, valid_msec)
    FROM message_sends
),
marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER alike BETWEEN INTERVAL 9 SECOND AND INTERVAL 11 SECOND, false) AS retries
    FROM calls
    WINDOW alike AS (PARTITION BY feed, call ORDER BY ts, seq)
),
chained AS (
    SELECT *, count(*) FILTER (NOT retries) OVER (PARTITION BY feed, call ORDER BY ts, seq) AS chain_no FROM marked
)
SELECT feed, seq, cluster_id, ts, row_number() OVER attempts AS attempt, first_value(seq) OVER attempts AS first_seq
FROM chained
WINDOW attempts AS (PARTITION BY feed, call, chain_no ORDER BY ts, seq)
