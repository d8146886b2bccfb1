"""Brute-force DuckDB SQL reference implementations of the corpus queries that can be expressed in SQL."""

EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT queries.vec_id AS query_id, candidates.vec_id,
        list_dot_product(queries.components, candidates.components)::BIGINT AS score
    FROM vectors AS queries JOIN vectors AS candidates ON queries.vec_id <> candidates.vec_id
    WHERE queries.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
