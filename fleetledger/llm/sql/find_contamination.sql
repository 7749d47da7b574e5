WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[first : first + 9], ' ')
                   FOR first IN generate_series(1, greatest(1, len(words) - 9))]) AS phrase
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - size + 1)) AS first,
           unnest([array_to_string(words[place : place + size - 1], ' ')
                   FOR place IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + size)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
