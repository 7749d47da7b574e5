WITH queue AS (
    SELECT 'stored' AS origin, id AS ref_id, cluster_id, worker, cmd, created, valid_until FROM messages
    UNION
    SELECT 'sent', seq, cluster_id, worker, cmd, ts, ts + to_milliseconds(valid_msec)
    FROM message_sends
    WHERE cmd IS NOT NULL AND valid_msec IS NOT NULL
), timed AS (
    SELECT *,
           (SELECT min(ts) FROM heartbeats h
            WHERE kind = 'poll' AND h.cluster_id = q.cluster_id AND h.worker = q.worker
              AND ts BETWEEN created AND valid_until) AS delivered_at
    FROM queue q
)
SELECT origin, ref_id, cluster_id, worker, cmd, valid_until,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN valid_until < TIMESTAMP '2025-03-01 00:30:00' THEN 'expired'
            ELSE 'queued' END AS outcome,
       delivered_at,
       CASE WHEN delivered_at IS NOT NULL
            THEN row_number() OVER (PARTITION BY cluster_id, worker, delivered_at ORDER BY origin DESC, ref_id)
       END AS queue_pos
FROM timed
