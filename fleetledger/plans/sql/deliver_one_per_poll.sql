-- Steps through each worker's polls one by one, remembering the messages taken so far.
WITH RECURSIVE sent AS MATERIALIZED (
    SELECT DISTINCT seq, cluster_id, worker, cmd, ts, ts + to_milliseconds(valid_msec) AS valid_until
    FROM message_sends
    WHERE cmd IS NOT NULL AND valid_msec IS NOT NULL
), polls AS MATERIALIZED (
    SELECT h.cluster_id, h.worker, h.seq, h.ts, list(DISTINCT m.seq) AS on_offer,
           row_number() OVER (PARTITION BY h.cluster_id, h.worker ORDER BY h.ts, h.seq) AS turn
    FROM heartbeats h
    JOIN sent m ON m.cluster_id = h.cluster_id AND m.worker = h.worker AND h.ts BETWEEN m.ts AND m.valid_until
    WHERE kind = 'poll'
    GROUP BY h.cluster_id, h.worker, h.seq, h.ts
), states AS (
    SELECT DISTINCT cluster_id, worker, 0::BIGINT AS turn, []::BIGINT[] AS gone, NULL::BIGINT AS taken,
           NULL::BIGINT AS poll_seq, NULL::TIMESTAMP AS delivered_at
    FROM polls
    UNION ALL
    SELECT p.cluster_id, p.worker, p.turn, list_append(s.gone, s.taken),
           list_min(list_filter(on_offer, lambda seq: NOT list_contains(list_append(s.gone, s.taken), seq))),
           p.seq, p.ts
    FROM states s JOIN polls p ON p.cluster_id = s.cluster_id AND p.worker = s.worker AND p.turn = s.turn + 1
)
SELECT seq, m.cluster_id, m.worker, cmd, poll_seq, delivered_at
FROM sent m LEFT JOIN states ON taken = seq
