WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS term,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS weight
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, sum(asked.weight * found.weight)::BIGINT AS score
    FROM components AS asked
    JOIN components AS found USING (term)
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id <> found.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
