WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT queries.vec_id AS query_id, others.vec_id, list_inner_product(queries.vector, others.vector)::BIGINT AS score
    FROM vectors AS queries
    JOIN vectors AS others ON others.vec_id <> queries.vec_id
    WHERE queries.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
