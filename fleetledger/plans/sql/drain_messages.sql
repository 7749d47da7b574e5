WITH judged AS (
    SELECT *,
           CASE WHEN valid_until < TIMESTAMP '2025-03-01' THEN 'expired'
                WHEN EXISTS (FROM heartbeats h
                        WHERE kind = 'poll' AND h.cluster_id = m.cluster_id AND h.worker = m.worker)
                THEN 'delivered'
                ELSE 'remaining' END AS outcome
    FROM messages m
)
SELECT id, cluster_id, worker, cmd, content, created, outcome,
       CASE WHEN outcome = 'delivered'
            THEN row_number() OVER (PARTITION BY cluster_id, worker, outcome ORDER BY id) END AS queue_pos
FROM judged
