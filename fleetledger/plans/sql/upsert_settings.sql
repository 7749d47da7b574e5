WITH edits AS (
    SELECT cluster_id, doc ->> '$.name' AS name, arg_max(doc ->> '$.value', seq) AS new_value
    FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM row_edits)
    WHERE table_name = 'cluster_settings' AND op = 'upsert'
      AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.value') = 'VARCHAR'
    GROUP BY ALL
)
SELECT cluster_id, name, coalesce(new_value, s.value) AS value,
       CASE WHEN s.value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'kept' ELSE 'updated' END AS effect
FROM cluster_settings s FULL JOIN edits USING (cluster_id, name)
