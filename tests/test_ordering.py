import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import ordering, quantiles
from featurelab.operators.ordering import Ordering, head_rows, tail_rows
from featurelab.operators.quantiles import exact_quantiles
from featurelab.operators.splits import (
    SPLITS,
    OrderedSplit,
    assign_batches,
    repeat_rows,
    shuffle_rows,
    split_sizes,
    with_split_indices,
)
from featurelab.plans.text import epoch_shuffle_batches
from featurelab.runtime.bounded import create_local_df
from tests.support import collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def many_ranges(monkeypatch):
    """Lower the size thresholds so small inputs exercise the large-dataset code paths."""
    monkeypatch.setattr(ordering, "MIN_RANGE_BYTES", 200)
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 0)


def _make_ids_df(spark, ids):
    ids = list(ids)
    random.Random(1).shuffle(ids)
    return create_local_df(spark, [(row_id,) for row_id in ids], "id bigint")


def test_row_indices_follow_key_order_with_gaps_and_extreme_values(spark):
    ids = sorted([-(2**63), 2**63 - 1, *range(100), *range(2**60, 2**60 + 100)])
    indexed_df = Ordering(_make_ids_df(spark, ids), ["id"]).number()
    assert collect_sorted_rows(indexed_df) == [
        (row_id, index, len(ids)) for index, row_id in enumerate(ids)
    ]


def test_hashed_keys_are_evenly_range_partitioned_without_sampling(spark):
    keys_df = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    order = Ordering(keys_df, ["key"], hashed=True)
    sizes = [
        size for _, size in keys_df.groupBy(order.range_number()).count().collect()
    ]
    assert len(sizes) == len(order.cuts) + 1 > 100 and max(sizes) < 2 * min(sizes)
    assert [index for _, index, _ in collect_sorted_rows(order.number())] == list(
        range(20_000)
    )


def test_string_keys_are_ordered_by_code_point(spark):
    chars = ["", " ", '"', "\\", "A", "a", "é", "\uffee", "😀"]
    keys = sorted({first + second for first in chars for second in chars})
    df = create_local_df(spark, [(key,) for key in reversed(keys)], "key string")
    indexed_df = Ordering(df, ["key"]).number()
    assert [key for key, *_ in collect_sorted_rows(indexed_df, "row_index")] == keys


def test_row_indices_accumulate_weights_per_group(spark):
    rows = [("hot" if key % 4 else "cold", key, key % 3 + 1) for key in range(200)]
    df = create_local_df(spark, rows, "kind string, key int, weight bigint")
    expected = [
        (
            group,
            key,
            weight,
            sum(w for other_group, k, w in rows if other_group == group and k < key),
            sum(w for other_group, _, w in rows if other_group == group),
        )
        for group, key, weight in rows
    ]
    assert (
        collect_sorted_rows(Ordering(df, ["key"], ["kind"], "weight").number(), "key")
        == expected
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(5000).withColumn("kind", F.lit("only"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_df = Ordering(df, ["id"], ["kind"]).number()
        rows = indexed_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_keys_at_returns_keys_for_row_indices(spark):
    order = Ordering(_make_ids_df(spark, range(0, 900, 3)), ["id"])
    assert order.keys_at([0, 1, 150, 150, 299, 300]) == [0, 3, 450, 450, 897, None]


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(1000, (700, 150, 150)), (90, (62, 13, 15)), (2, (1, 0, 1)), (1, (0, 0, 1))],
)
def test_splits_are_contiguous_and_exactly_sized(spark, rows, sizes):
    df = _make_ids_df(spark, range(0, rows * 7, 7))
    expected = [
        (name, index)
        for name, n in zip(["train", "val", "test"], sizes)
        for index in range(n)
    ]
    indexed_rows = collect_sorted_rows(
        with_split_indices(df, "id").select("id", "split", "split_index")
    )
    assert [row[1:] for row in indexed_rows] == expected
    split = OrderedSplit.fit(df, "id")
    for name in SPLITS:
        assert collect_sorted_rows(split.rows(df, name)) == [
            row[:2] for row in indexed_rows if row[1] == name
        ]


@pytest.mark.parametrize(("train", "val"), [(0.5, 0.5), (1.0, 0.0), (0.0, 0.0)])
def test_empty_splits_are_allowed(spark, train, val):
    df = _make_ids_df(spark, range(10))
    split = OrderedSplit.fit(df, "id", train, val)
    assert {name: split.rows(df, name).count() for name in SPLITS} == split.sizes


def test_split_fractions_summing_above_one_raise():
    with pytest.raises(ValueError, match="shares"):
        split_sizes(10, train=0.9, val=0.2)


def test_final_partial_batch_is_kept(spark):
    batches_df = assign_batches(
        Ordering(_make_ids_df(spark, range(10)), ["id"]).number(), batch_size=4
    )
    sizes = collect_sorted_rows(batches_df.groupBy("batch_no", "batch_rows").count())
    assert sizes == [(0, 4, 4), (1, 4, 4), (2, 2, 2)]


def test_repeat_rows_indexes_copies_consecutively(spark):
    repeated_df = repeat_rows(_make_ids_df(spark, [5, 70]), "id", copies=2)[
        "row_index", "copy_no", "id"
    ]
    assert collect_sorted_rows(repeated_df) == [
        (0, 0, 5),
        (1, 0, 70),
        (2, 1, 5),
        (3, 1, 70),
    ]
    with pytest.raises(ValueError, match="at least one"):
        repeat_rows(_make_ids_df(spark, [5]), "id", copies=0)


def test_shuffle_rows_depends_on_seed_but_not_partitioning(spark):
    df = _make_ids_df(spark, range(200))

    def collect_shuffled(input_df, seed):
        return collect_sorted_rows(shuffle_rows(input_df, "id", 2, seed), "epoch", "id")

    assert collect_shuffled(df.coalesce(1), 42) == collect_shuffled(
        df.repartition(7), 42
    )
    assert collect_shuffled(df, 42) != collect_shuffled(df, 43)


def test_epochs_are_uncorrelated_permutations_of_training_texts(spark, small_data):
    batches_pdf = (
        epoch_shuffle_batches(spark, small_data)
        .toPandas()
        .sort_values(["epoch", "text_id"])
    )
    indices = batches_pdf.row_index.to_numpy().reshape(15, 1400)
    assert (np.sort(indices) == np.arange(1400)).all()
    correlations = np.corrcoef(np.vstack([indices, np.arange(1400)])) - np.eye(16)
    assert np.abs(correlations).max() < 5 / np.sqrt(1400)
    assert (batches_pdf.batch_no == batches_pdf.row_index // 32).all()
    assert (
        batches_pdf.batch_rows == np.where(batches_pdf.batch_no == 43, 24, 32)
    ).all()


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_rank_based_quantiles_match_numpy(spark, by):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(1e9, 1, 301),
        "mostly equal": np.r_[np.full(400, 7.0), rng.integers(0, 20, 50)],
        "even": np.array([1.0, 2, 3, 4]),
        "single": np.array([5.0]),
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    df = create_local_df(spark, rows, "kind string, x double")
    quantile_rows = exact_quantiles(df, "x", probabilities, by).collect()
    assert len(quantile_rows) == (len(groups) if by else 1)
    for row in quantile_rows:
        values = groups[row.kind] if by else np.concatenate(list(groups.values()))
        assert row.quantiles == pytest.approx(
            np.quantile(values, probabilities), rel=1e-14
        )


def test_head_and_tail_are_in_key_order(spark):
    df = _make_ids_df(spark, range(9))
    assert [row.id for row in head_rows(df, "id", 2).collect()] == [0, 1]
    assert [row.id for row in tail_rows(df, "id", 2).collect()] == [7, 8]
