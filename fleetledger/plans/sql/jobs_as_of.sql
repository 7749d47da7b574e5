WITH midnights AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-02-02', TIMESTAMP '2025-03-01', INTERVAL 1 DAY)) AS as_of
)
SELECT as_of, cluster_id, uuid, id AS history_id, status, worker, weight, error, enabled <> 0 AS enabled
FROM job_history JOIN midnights ON ts <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, cluster_id, uuid ORDER BY ts DESC, id DESC) = 1
