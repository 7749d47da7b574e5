WITH lowered AS (
    SELECT *, translate(split_part(coalesce(error, ''), chr(10), 1),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS headline
    FROM job_history
    WHERE status = 'error'
), signed AS (
    SELECT *, trim(regexp_replace(regexp_replace(headline, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ') AS signature
    FROM lowered
)
SELECT signature, row_number() OVER (ORDER BY count(*) DESC, signature) AS place, count(*) AS n_rows,
       count(DISTINCT (cluster_id, uuid)) AS n_jobs, count(DISTINCT cluster_id) AS n_clusters,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_min_null(error, id) AS example
FROM signed
GROUP BY signature
