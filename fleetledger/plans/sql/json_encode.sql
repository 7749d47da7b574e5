SELECT DISTINCT seq, cluster_id, worker,
       coalesce(json_merge_patch('{}', to_json(payload))::VARCHAR, 'null') AS content,
       coalesce(to_json(payload)::VARCHAR, 'null') AS with_nulls
FROM message_sends
