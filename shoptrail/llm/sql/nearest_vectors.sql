WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asking.place, asking.vec_id AS query_id, found.vec_id,
           coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(asking.vector, found.vector)]), 0)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.place <> found.place
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id NULLS LAST))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
