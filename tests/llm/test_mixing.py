from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurelab.llm import jobs, mixing, sql
from featurelab.operators import lookup
from featurelab.runtime.bounded import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, physical_plan, collect_sorted_rows, run_sql


def _plan(spark, sources, **kwargs):
    sources_df = create_local_df(
        spark, sources, "source string, source_size bigint, weight double"
    )
    return mixing.plan_mix(sources_df, **kwargs)


def test_job_allocates_150_percent_of_corpus_size_without_python_udfs(
    spark, small_data
):
    mixed_df = jobs.mix_sources(spark, small_data)
    assert "Python" not in physical_plan(mixed_df) and "Arrow" not in physical_plan(
        mixed_df
    )
    assert_same_table(
        mixed_df["doc_id", "size", "source_size"],
        run_sql(sql.SOURCE_SIZES_SQL, small_data),
    )
    mixed_pdf = mixed_df.toPandas()
    targets = mixed_pdf.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert targets.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert targets.taken.sum() == pytest.approx(targets.target.sum(), rel=0.05)
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "a0", "￿", "😀", None]
    sizes = mixing.compute_source_sizes(
        documents(spark, [(1, "x", None, name) for name in names])
    )
    weights = {
        row.source: row.weight
        for row in mixing.assign_weights_round_robin(sizes, [3, 1, 2]).collect()
    }
    assert weights == dict(zip(names, [3, 1, 2, 3, 1, 2, 3]))


def test_redistributes_excess_budget_until_no_target_exceeds_cap(spark):
    sources = [("a", 10, 1), ("b", 80, 1), ("c", 210, 1), ("d", 0, 5), ("e", 0, None)]
    plan = _plan(spark, sources, budget=1.5)
    assert [target for _, target in collect_sorted_rows(plan["source", "target"])] == [
        20,
        160,
        270,
        0,
        0,
    ]


def test_budget_above_total_capacity_caps_every_weighted_source(spark):
    plan = _plan(spark, [("a", 10, 1), ("b", 30, 2), ("c", 50, 0)], budget=9)
    assert collect_sorted_rows(plan["source", "rate"]) == [("a", 2), ("b", 2), ("c", 0)]


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_sampling_depends_on_rate_and_seed_but_not_partitioning(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(
        spark, [(n, "word", None, "a" if n % 2 else None) for n in range(8_000)]
    )
    plan = _plan(spark, [("a", 4_000, 9), (None, 4_000, 1)], budget=1.5, max_repeats=5)
    copy_counts = Counter(row.doc_id for row in mixing.mix(docs, plan).collect())
    for first_doc_id, rate in enumerate([0.3, 2.7]):
        source_copy_counts = [copy_counts[n] for n in range(first_doc_id, 8_000, 2)]
        assert set(source_copy_counts) == {int(rate), int(rate) + 1}
        assert sum(source_copy_counts) / len(source_copy_counts) == pytest.approx(
            rate, abs=0.03
        )
    assert (
        Counter(row.doc_id for row in mixing.mix(docs.repartition(3), plan).collect())
        == copy_counts
    )
    assert (
        Counter(row.doc_id for row in mixing.mix(docs, plan, seed=1).collect())
        != copy_counts
    )


def test_edge_case_and_duplicate_rows_are_copied_unchanged(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    sizes = mixing.compute_source_sizes(docs)
    assert collect_sorted_rows(sizes) == [
        (None, sum(len(split_words(text)) for _, text in rows))
    ]
    mixed_df = mixing.mix(
        docs, mixing.plan_mix(sizes.withColumn("weight", F.lit(1)), budget=2)
    )
    assert Counter(mixed_df.collect()) == Counter(docs.collect() * 2)
    assert mixed_df.columns == docs.columns


def test_empty_input_and_sources_missing_from_plan_return_no_rows(spark):
    plan = jobs.build_default_mix_plan(documents(spark, []))
    assert mixing.mix(documents(spark, []), plan).count() == 0
    assert mixing.mix(documents(spark, [(1, "a", None, "new")]), plan).count() == 0
