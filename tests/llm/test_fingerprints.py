import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm import jobs
from featurelab.llm.fingerprints import MinHasher, to_hex
from featurelab.runtime.bounded import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_sorted_rows


def _estimate_similarities(spark, hasher, pairs):
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(F.col(column)).alias(column) for column in "ab")
    )
    return np.array(
        fingerprints_df.select(hasher.likeness(F.col("a"), F.col("b"))).collect()
    ).ravel()


def _make_overlapping_pair(pair_id, num_shingles, num_shared):
    words = [f"t{pair_id}w{n}" for n in range(2 * num_shingles + 4 - num_shared)]
    return " ".join(words[: num_shingles + 4]), " ".join(words[-num_shingles - 4 :])


@pytest.mark.parametrize(
    ("hasher", "shingles", "shared"),
    [
        (MinHasher(), 3, 2),
        (MinHasher(), 30, 12),
        (MinHasher(), 900, 800),
        (MinHasher(bins=512, bits=1), 60, 40),
        (MinHasher(bins=128, bits=8), 60, 40),
    ],
)
def test_jaccard_estimate_is_unbiased(spark, hasher, shingles, shared):
    estimates = _estimate_similarities(
        spark, hasher, [_make_overlapping_pair(n, shingles, shared) for n in range(80)]
    )
    assert estimates.mean() == pytest.approx(shared / (2 * shingles - shared), abs=0.02)
    assert estimates.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    estimates = _estimate_similarities(
        spark, MinHasher(), [(f"a{n}", f"b{n}") for n in range(100)]
    )
    assert 0 <= estimates.min() and estimates.max() < 0.1


def test_fingerprints_match_only_for_equal_word_sequences(spark):
    docs = with_conflicting_columns(make_numbered_documents(spark, EDGE_CASE_TEXTS * 2))
    fingerprints_df = docs.select(
        "doc_id", to_hex(MinHasher().fingerprint(F.col("text")))
    )
    values = [value for _, value in collect_sorted_rows(fingerprints_df)]
    assert [values.index(value) for value in values] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
    ] * 2
    assert {len(value) for value in values} == {256}


def test_long_text_is_not_truncated(spark):
    (estimate,) = _estimate_similarities(
        spark, MinHasher(), [_make_overlapping_pair(0, 90_000, 60_000)]
    )
    assert estimate == pytest.approx(0.5, abs=0.1)


def test_empty_input_returns_no_fingerprints(spark):
    assert len(_estimate_similarities(spark, MinHasher(), [])) == 0


def test_job_uses_no_python_udfs(spark, tiny_data):
    fingerprints_df = jobs.fingerprint_documents(spark, tiny_data)
    assert "Python" not in physical_plan(
        fingerprints_df
    ) and "Arrow" not in physical_plan(fingerprints_df)
    assert fingerprints_df.filter(F.length("fingerprint") == 256).count() == 200


@pytest.mark.parametrize("settings", [{"bits": 3}, {"bins": 100}, {"bins": 8}])
def test_rejects_settings_incompatible_with_bit_packing(settings):
    with pytest.raises(ValueError):
        MinHasher(**settings)
