"""DuckDB reference queries for the parts of the corpus jobs that can be expressed in SQL."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    )) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)),
reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
       if(size > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS representative_id
FROM documents LEFT JOIN sizes USING (doc_id)
JOIN (SELECT doc_id, min(found) AS component_id FROM reached GROUP BY ALL) USING (doc_id)"""

SOURCE_SIZES_SQL = f"""
WITH {_WORDS_CTE}
SELECT doc_id, len(words) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM words"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scored WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5"""
