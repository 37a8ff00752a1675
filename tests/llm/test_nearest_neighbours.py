import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm import jobs, nearest_neighbours, sql
from featurelab.llm.nearest_neighbours import quantize, top_inner_products
from featurelab.runtime.bounded import create_local_df
from featurelab.runtime.storage import checkpoint
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def _make_vectors_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")


def _search(queries, candidates, **options):
    return collect_sorted_rows(
        top_inner_products(queries, candidates, **options), "query_id", "rank"
    )


def _assert_exact(spark, matrix, **options):
    vectors_df = _make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, len(matrix), 5):
        scores = matrix @ matrix[query_id]
        top_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:5]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert (
        _search(vectors_df.filter("vec_id % 5 = 0"), vectors_df, **options) == expected
    )


def test_nearest_embeddings_matches_sql(spark, small_data):
    expected = run_sql(sql.TOP_INNER_PRODUCTS_SQL, small_data)
    assert_same_table(jobs.nearest_embeddings(spark, small_data), expected)


def test_handles_ties_duplicates_and_zero_vectors_across_tiles(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (900, 3))
    matrix[::3], matrix[10] = [3, 3, -2], 0
    _assert_exact(spark, matrix, pivots=30, tile_rows=40)


def test_scores_are_exact_beyond_double_precision(spark):
    _assert_exact(spark, 10**9 + np.random.default_rng(1).integers(0, 9, (60, 4)))


@pytest.fixture
def sent(monkeypatch):
    """Capture the DataFrame of replicated candidates for each search in the test."""
    replicated_dfs = []
    original_replicate = nearest_neighbours._replicate

    def replicate_spy(*args):
        replicated_dfs.append(checkpoint(original_replicate(*args)))
        return replicated_dfs[-1]

    monkeypatch.setattr(nearest_neighbours, "_replicate", replicate_spy)
    return replicated_dfs


def test_clustered_vectors_are_replicated_to_few_groups(spark, sent):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    centres *= 1_000 / np.linalg.norm(centres, axis=1, keepdims=True)
    matrix = (
        centres[rng.integers(0, 12, 2_000)] + rng.normal(0, 8, (2_000, 16))
    ).astype(int)
    _assert_exact(spark, matrix, pivots=60)
    assert sent[0].agg(F.sum(F.bit_count("groups"))).first()[0] < 0.2 * 60 * len(matrix)


def test_groups_with_same_candidates_share_replicas(spark, sent):
    matrix = np.random.default_rng(3).integers(-99, 100, (600, 48))
    _assert_exact(spark, matrix, pivots=100)
    assert len(matrix) < sent[0].count() <= 2 * len(matrix)


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [0.5, -0.001]), (2, [1.0]), (2, [1.0]), (3, [])]
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 4)]
    df = with_conflicting_columns(
        create_local_df(spark, rows, "vec_id int, values array<float>")
    )
    df = df.withColumn("vector", quantize(F.col("values")))
    assert _search(df.filter("vec_id <> 2 OR vec_id IS NULL"), df) == [
        (1, 1, 2, 128 * 256),
        (1, 2, 2, 128 * 256),
        (1, 3, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
        (3, 3, 2, 0),
    ]


@pytest.mark.parametrize(("queries", "candidates"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    input_dfs = (
        _make_vectors_df(spark, [(1, [2, 3])] * count)
        for count in (queries, candidates)
    )
    assert _search(*input_dfs) == []
