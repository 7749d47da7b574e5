WITH queue AS (
    SELECT 'stored' AS origin, id AS ref_id, cluster_id, worker, cmd, created, valid_until FROM messages
    UNION
    SELECT 'sent', seq, cluster_id, worker, cmd, ts, ts + to_milliseconds(valid_msec)
    FROM message_sends
    WHERE cmd IS NOT NULL AND valid_msec IS NOT NULL
), minutes AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-01 00:30:00', INTERVAL 1 MINUTE)) AS as_of
), timed AS (
    SELECT q.*, h.ts AS next_poll
    FROM queue q
    ASOF LEFT JOIN (FROM heartbeats WHERE kind = 'poll') h
      ON h.cluster_id = q.cluster_id AND h.worker = q.worker AND q.created <= h.ts
)
SELECT cluster_id, as_of, count(*) AS n_pending, count(DISTINCT worker) AS n_workers,
       (epoch_us(as_of) - epoch_us(min(created))) / 1e6 AS oldest_s
FROM timed JOIN minutes ON as_of BETWEEN created AND valid_until
WHERE next_poll IS NULL OR next_poll > as_of
GROUP BY cluster_id, as_of
