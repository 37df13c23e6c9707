WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        sought.vec_id AS query_id,
        candidate.vec_id,
        list_inner_product(sought.vector, candidate.vector)::BIGINT AS score
    FROM vectors AS sought
    JOIN vectors AS candidate ON candidate.vec_id <> sought.vec_id
    WHERE sought.vec_id % 100 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 10
