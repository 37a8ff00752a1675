import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.llm import key_tables
from featurelab.llm.key_tables import BloomFilter, pack_table, sum_weights
from featurelab.llm.word_keys import compute_word_keys
from featurelab.runtime.bounded import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from tests.support import collect_sorted_rows

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63, 300)
NAMES, BUCKETS = ["hits", "gain"], 6


def _get_actual_and_expected_sums(spark, num_rows):
    """Return actual and expected weight sums for 40 random keys per row, some not in the lookup table."""
    key_indices = np.random.default_rng(1).integers(0, len(KEYS), (num_rows, 40))
    queries = [
        (row_id, KEYS[indices].tobytes()) for row_id, indices in enumerate(key_indices)
    ] + [(num_rows, b"")]
    weights = [(int(key), 1.0, i / 4) for i, key in enumerate(KEYS[:200])]
    weights_df = create_local_df(
        spark, weights, "key bigint, hits double, gain double"
    ).coalesce(2)
    queries = create_local_df(spark, queries, "row bigint, keys binary").coalesce(2)
    matched_indices = [indices[indices < 200] for indices in key_indices]
    expected = [
        (row_id, len(indices), indices.sum() / 4)
        for row_id, indices in enumerate(matched_indices)
    ]
    return (
        sum_weights(queries, pack_table(weights_df, NAMES, BUCKETS), NAMES, BUCKETS),
        expected,
    )


@pytest.mark.parametrize("page_rows", [2**14, 7])
def test_sums_are_exact_regardless_of_page_size(spark, monkeypatch, page_rows):
    monkeypatch.setattr(key_tables, "_PAGE_ROWS", page_rows)
    sums_df, expected = _get_actual_and_expected_sums(spark, 100)
    assert collect_sorted_rows(sums_df) == expected


def test_join_does_not_fan_out_per_text_and_bucket(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    intermediate_dfs = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(*args):
        intermediate_dfs.append(original_map_in_arrow(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    _get_actual_and_expected_sums(spark, 1000)
    assert max(df.count() for df in intermediate_dfs) <= 2 * BUCKETS


def test_bloom_filter_size_scales_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(key_tables, "_MIN_FILTER_BYTES", 512)
    keys_df = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    bloom = BloomFilter.of(keys_df)
    assert bloom.words.nbytes == 20_480
    assert bloom.passes(keys_df.toArrow()["key"].to_numpy().view(np.uint64)).all()
    assert bloom.passes(KEYS.view(np.uint64)).mean() < 0.1


def test_word_keys_match_only_for_equal_words():
    # Synthetic words that differ only in length or in their last byte.
    similar_words = " ".join(
        "w" * length + suffix
        for length in range(80)
        for suffix in ("", "\0", "a", "A", "é")
    )
    texts = [similar_words, *(text or "" for text in EDGE_CASE_TEXTS), similar_words]
    keys, word_counts = compute_word_keys(pa.array(texts))
    words = [word for text in texts for word in split_words(text)]
    word_ids = {}
    assert list(word_counts) == [len(split_words(text)) for text in texts]
    assert list(pd.factorize(keys)[0]) == [
        word_ids.setdefault(w, len(word_ids)) for w in words
    ]
    assert keys.all()
