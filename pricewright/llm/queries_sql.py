"""DuckDB reference queries that the tests use to verify the corpus queries expressible in SQL."""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id, md5(text) AS digest,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_no, doc_id, digest, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT (doc_id, digest)) >= 3
), decided AS (
    SELECT keyed.*, shared.line_key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS is_dropped
    FROM keyed LEFT JOIN shared ON keyed.line_key = shared.line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM decided GROUP BY row_no, doc_id
"""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(256 * x::DOUBLE))) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
