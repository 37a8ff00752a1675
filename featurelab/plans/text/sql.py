"""Independent DuckDB reference queries for the text jobs, over views named after the tables."""

from featurelab.plans.passengers.sql import build_histogram_sql, build_ordered_split_sql


def _build_tokenize_sql(text_expr: str) -> str:
    return (
        rf"regexp_extract_all(coalesce({text_expr}, ''), '[\pL\pM\pN_]+|[^\pZ\t-\r]')"
    )


def _build_occurrences_sql(source: str, key: str) -> str:
    return f"""(
    SELECT {key}, unnest(tokens) AS token, unnest(range(len(tokens)))::INT AS place
    FROM (SELECT {key}, {_build_tokenize_sql("lower(text)")} AS tokens FROM {source}))"""


def _build_vocabulary_sql(source: str, key: str, size: int) -> str:
    return f"""(
    SELECT (1 + row_number() OVER (ORDER BY count(*) DESC, min([{key}, place])))::INT AS token_id,
           token, count(*) AS freq
    FROM {_build_occurrences_sql(source, key)} GROUP BY token QUALIFY token_id < {size}
    UNION ALL VALUES (0, '<PAD>', 0), (1, '<UNK>', 0))"""


def _build_truncated_tokens_sql(source: str, key: str, size: int) -> str:
    return f"""(
    SELECT {key}, place, coalesce(v.token_id, 1) AS token_id, coalesce(v.token, '<UNK>') AS entry
    FROM {_build_occurrences_sql(source, key)} o LEFT JOIN {_build_vocabulary_sql(source, key, size)} v USING (token)
    WHERE place < 50)"""


def _build_sequences_sql(source: str, key: str, size: int) -> str:
    return f"""(
    SELECT {key}, list_resize(coalesce(ids, []), 50, 0) AS token_ids, coalesce(known, []) AS entries
    FROM {source} LEFT JOIN (
        SELECT {key}, list(token_id ORDER BY place) AS ids, list(entry ORDER BY place) AS known
        FROM {_build_truncated_tokens_sql(source, key, size)} GROUP BY {key}) USING ({key}))"""


_SPLIT = build_ordered_split_sql("sentences", "text_id")
_SEQUENCES = _build_sequences_sql("sentences", "text_id", 5000)
_LENGTHS = f"(SELECT 'length' AS column_name, len({_build_tokenize_sql('text')})::DOUBLE AS v FROM sentences)"

TEXT_TOKENIZE = f"""
SELECT text_id, {_build_tokenize_sql("lower(text)")} AS tokens, len(tokens)::INT AS token_count
FROM sentences"""

TOKEN_FREQUENCIES = f"""
SELECT token, count(*) AS freq, min(text_id) AS first_text_id,
       first(place ORDER BY text_id, place) AS first_position
FROM {_build_occurrences_sql("sentences", "text_id")} GROUP BY token"""

TOKEN_LENGTH_STATS = f"""
SELECT count(*) AS texts, coalesce(sum(v), 0)::BIGINT AS total_tokens, avg(v) AS mean_tokens,
       min(v)::INT AS min_tokens, max(v)::INT AS max_tokens
FROM {_LENGTHS}"""

TOKEN_LENGTH_HISTOGRAM = f"""
SELECT bin_no, bin_low, bin_high, row_count AS texts FROM ({build_histogram_sql(_LENGTHS)})"""

VOCABULARY_BUILD = f"FROM {_build_vocabulary_sql('sentences', 'text_id', 5000)}"

VOCABULARY_COVERAGE = f"""
WITH texts AS (SELECT *, len({_build_tokenize_sql("lower(text)")}) AS n FROM {_SPLIT}),
train AS (FROM texts WHERE split = 'train'),
strange AS (SELECT text_id, count(*) AS misses
            FROM {_build_occurrences_sql("texts", "text_id")}
            ANTI JOIN {_build_vocabulary_sql("train", "text_id", 5000)} USING (token) GROUP BY text_id)
SELECT split, count(*) AS texts, sum(n)::BIGINT AS total_tokens,
       coalesce(sum(misses), 0)::BIGINT AS unknown_tokens,
       unknown_tokens / nullif(total_tokens, 0) AS unknown_rate,
       count(*) FILTER (n > 50) AS truncated_texts,
       sum(greatest(50 - n, 0))::BIGINT AS padding_slots
FROM texts LEFT JOIN strange USING (text_id) GROUP BY split"""

TEXT_DATASET_BUILD = f"""
SELECT text_id, split,
       (row_number() OVER (PARTITION BY split ORDER BY text_id) - 1) // 32 AS batch_no,
       token_ids, label
FROM {_SPLIT} JOIN {_SEQUENCES} USING (text_id)"""

DOCUMENT_SEQUENCES = f"""
SELECT doc_id, token_ids, len({_build_tokenize_sql("lower(text)")})::INT AS token_count
FROM documents JOIN {_build_sequences_sql("documents", "doc_id", 10000)} USING (doc_id)"""

DECODE_SEQUENCES = f"""
SELECT text_id, token_ids, list_resize(entries, 50, '<PAD>') AS decoded_tokens,
       coalesce(array_to_string(entries, ' '), '') AS decoded_text
FROM {_SEQUENCES}"""

CORPUS_REPEAT = f"""
SELECT copy_no * (SELECT count(*) FROM sentences) + row_index AS row_index,
       copy_no::INT AS copy_no, text_id, label
FROM (SELECT *, unnest(range(100)) AS copy_no FROM {_SPLIT})"""

EMBED_WITH_POSITIONS = f"""
SELECT text_id, place AS token_no, token_id,
       list_transform(weights, lambda weight, i: (
           weight::DOUBLE * sqrt(128)
           + sin(place * pow(10000, -((i - 1) // 2) / 64) + (i - 1) % 2 * pi() / 2))::FLOAT
       ) AS embedding
FROM {_build_truncated_tokens_sql("sentences", "text_id", 5000)}
JOIN network_weights ON network = 'transformer' AND layer = 'embedding' AND unit_no = token_id"""

NGRAM_TEXT_SCORES = f"""
WITH seen AS (FROM {_build_occurrences_sql("sentences", "text_id")} WHERE place < 50),
grams AS (SELECT text_id, token AS gram FROM seen
          UNION ALL
          SELECT text_id, token || ' ' || lead(token) OVER (PARTITION BY text_id ORDER BY place)
          FROM seen)
SELECT text_id, coalesce(sum(weight), 0) AS score, 1 / (1 + exp(-score)) AS probability,
       (score > 0)::INT AS prediction
FROM sentences LEFT JOIN grams USING (text_id) LEFT JOIN ngram_weights USING (gram)
GROUP BY text_id"""
