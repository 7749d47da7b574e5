WITH parsed AS (
    SELECT *, CASE WHEN json_type(try_cast(bare AS JSON)) = 'OBJECT' THEN bare END AS doc
    FROM (SELECT *, regexp_replace(config, '("(?:[^"\\]|\\.)*")|//[^\n]*|/\*.*?\*/', '\1 ', 'gs') AS bare
          FROM (SELECT DISTINCT * FROM job_requests))
)
SELECT seq, cluster_id, ts, uuid, op,
       CASE WHEN op NOT IN ('register', 'assign', 'set_status', 'set_pid', 'enable', 'disable', 'clear_error',
                            'stop', 'kill', 'delete', 'info') THEN 'unknown_op'
            WHEN op = 'register' AND config IS NULL OR op = 'set_status' AND status IS NULL
              OR op = 'assign' AND coalesce(worker, '') = '' THEN 'missing_argument'
            WHEN length(uuid) > 100 OR length(worker) > 100 OR length(status) > 10 OR length(error) > 1000
                 THEN 'too_long'
            WHEN op = 'register' AND json_type(doc, '$.general') IS DISTINCT FROM 'OBJECT' THEN 'bad_config'
            ELSE 'accepted' END AS outcome
FROM parsed
