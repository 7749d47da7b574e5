WITH sent AS (
    SELECT DISTINCT seq, cluster_id, worker, cmd, ts, ts + to_milliseconds(valid_msec) AS valid_until
    FROM message_sends
    WHERE cmd IS NOT NULL AND valid_msec IS NOT NULL
), timed AS (
    SELECT *,
           (SELECT min(h.ts) FROM heartbeats h
            WHERE kind = 'poll' AND h.cluster_id = m.cluster_id AND h.worker = m.worker
              AND h.ts BETWEEN m.ts AND valid_until) AS delivered_at
    FROM sent m
)
SELECT seq, cluster_id, worker, cmd, valid_until,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN valid_until < (SELECT max(ts) FROM heartbeats) THEN 'expired'
            ELSE 'queued' END AS outcome,
       delivered_at
FROM timed
