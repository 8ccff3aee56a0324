WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS whole
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT queries.vec_id AS query_id, candidates.vec_id, list_dot_product(queries.whole, candidates.whole)::BIGINT AS score
    FROM vectors AS queries JOIN vectors AS candidates ON len(queries.whole) = len(candidates.whole)
    WHERE queries.vec_id % 20 = 0 AND candidates.vec_id <> queries.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
