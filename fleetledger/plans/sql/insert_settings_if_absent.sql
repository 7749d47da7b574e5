WITH edits AS (
    SELECT cluster_id, doc ->> '$.name' AS name, arg_min(doc ->> '$.value', seq) AS new_value, count(DISTINCT seq) AS n
    FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc FROM row_edits)
    WHERE table_name = 'cluster_settings' AND op = 'insert_ignore'
      AND json_type(doc, '$.name') = 'VARCHAR' AND json_type(doc, '$.value') = 'VARCHAR'
    GROUP BY ALL
)
SELECT cluster_id, name, coalesce(s.value, new_value) AS value, s.value IS NULL AS inserted,
       coalesce(n, 0) - inserted::INTEGER AS n_ignored
FROM cluster_settings s FULL JOIN edits USING (cluster_id, name)
