FROM messages
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM messages) + row_number() OVER (ORDER BY seq), cluster_id, worker, cmd,
       coalesce(json_merge_patch('{}', to_json(payload))::VARCHAR, 'null'), ts, ts + to_milliseconds(valid_msec)
FROM (SELECT DISTINCT * FROM message_sends)
WHERE cmd IS NOT NULL AND epoch_us(ts) + 1000 * valid_msec::HUGEINT BETWEEN -62135596800000000 AND 253402300799999999
