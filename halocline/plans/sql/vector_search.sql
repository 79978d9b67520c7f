WITH usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, match_id))::INT AS place,
       match_id, label, similarity
FROM (SELECT q.vec_id AS query_id, m.vec_id AS match_id, m.label,
             round(list_cosine_similarity(q.vector, m.vector), 6) AS similarity
      FROM usable q JOIN usable m ON len(q.vector) = len(m.vector) AND q.vec_id != m.vec_id)
QUALIFY place <= 5
