WITH clusters AS (
    SELECT cluster_id FROM cluster_settings UNION SELECT cluster_id FROM workers
    UNION SELECT cluster_id FROM jobs UNION SELECT cluster_id FROM dump_lines
), versions AS (
    SELECT cluster_id, value AS stored_value,
           CASE WHEN value IS NULL THEN -1 WHEN regexp_full_match(value, '[0-9]{1,9}')
                THEN value::INTEGER END AS db_version
    FROM clusters LEFT JOIN (FROM cluster_settings WHERE name = 'db_version') USING (cluster_id)
)
SELECT *,
       CASE WHEN stored_value IS NULL THEN 'missing' WHEN db_version IS NULL THEN 'unreadable'
            WHEN db_version < 17 THEN 'behind' WHEN db_version = 17 THEN 'current' ELSE 'ahead' END AS verdict,
       len(list_filter(range(1, 18), lambda step: step > db_version))::INTEGER AS pending_steps,
       db_version IS NOT DISTINCT FROM 17 AS may_start
FROM versions
