import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm import jobs, sharding
from featurelab.llm.sharding import (
    sample_block_allocation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows


def _expected_shard_positions(num_rows, num_shards):
    return sorted(
        (index % num_shards, index // num_shards) for index in range(num_rows)
    )


def test_shard_documents_assigns_each_document_once(spark, small_data):
    docs = read_rows(f"{small_data}/documents.parquet")
    text_bytes_by_id = {row["doc_id"]: row["text"].encode() for row in docs}
    rows = jobs.shard_documents(spark, small_data).collect()
    assert sorted((row.shard, row.slot) for row in rows) == _expected_shard_positions(
        len(docs), 16
    )
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in text_bytes_by_id.items()
    }


def test_shuffle_is_uniform_and_depends_on_seed_not_partitioning(spark):
    docs = make_numbered_documents(spark, ["same"] * 5_003)

    def collect_assignments(df, **options):
        return np.array(
            collect_sorted_rows(
                shuffle_into_shards(df, 7, block_rows=100, **options)[columns]
            )
        )

    columns = ["doc_id", "shard", "slot"]
    assignments = collect_assignments(docs)
    assert sorted(map(tuple, assignments[:, 1:])) == _expected_shard_positions(5_003, 7)
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.05
    assert np.mean(assignments[1:, 1] == assignments[:-1, 1]) == pytest.approx(
        1 / 7, abs=0.02
    )
    assert (collect_assignments(docs.repartition(5)) == assignments).all()
    assert np.mean(
        collect_assignments(docs, seed=1)[:, 1] == assignments[:, 1]
    ) == pytest.approx(1 / 7, abs=0.02)


def test_heavily_duplicated_row_does_not_skew_blocks(spark, monkeypatch):
    max_block_sizes = []
    original_destination = sharding._destination

    def destination_spy(block, rank, block_sizes, *args):
        max_block_sizes.append(block_sizes.max())
        return original_destination(block, rank, block_sizes, *args)

    monkeypatch.setattr(sharding, "_destination", destination_spy)
    rows = [(n, "own") for n in range(2_000)] + [(-1, None)] * 1_001
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumn("tags", F.create_map(F.lit(1), "doc_id"))
    assignments, repartitioned_assignments = (
        collect_sorted_rows(
            shuffle_into_shards(df, 3, block_rows=100)["shard", "slot", "doc_id"]
        )
        for df in (docs, docs.repartition(5))
    )
    assert assignments == repartitioned_assignments and max(max_block_sizes) < 150
    assert [row[:2] for row in assignments] == _expected_shard_positions(len(rows), 3)
    assert Counter(row[2] for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    duplicates_per_shard = Counter(
        shard for shard, _, doc_id in assignments if doc_id == -1
    )
    assert list(duplicates_per_shard.values()) == pytest.approx([1_001 / 3] * 3, abs=50)


def test_allocation_matrix_has_exact_marginals_for_trillions_of_rows():
    block_sizes = np.array([3 * 10**12, 0, 5, 10**12 - 5, 8])
    cell_sizes = np.array([2 * 10**12 + 4] * 2)
    matrix = np.array(
        [
            sample_block_allocation(n, block_sizes, cell_sizes, seed=1)
            for n in range(len(block_sizes))
        ]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == block_sizes).all() and (
        matrix.sum(axis=0) == cell_sizes
    ).all()


def test_allocation_matrix_entries_are_hypergeometric():
    block_sizes = np.array([3, 2, 4, 1])
    cell_sizes = np.array([5, 3, 2])
    num_samples = 3_000
    observed = Counter(
        sample_block_allocation(2, block_sizes, cell_sizes, seed)[0]
        for seed in range(num_samples)
    )
    for count in range(5):
        probability = math.comb(5, count) * math.comb(5, 4 - count) / math.comb(10, 4)
        assert observed[count] / num_samples == pytest.approx(probability, abs=0.03)


def test_write_shards_preserves_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice")] * 2
    docs = with_conflicting_columns(documents(spark, rows))
    tagged_df = docs.withColumn("tags", F.create_map(F.lit(1), F.lit(2)))
    write_shards(shuffle_into_shards(tagged_df, 16, block_rows=3), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_rows(
        written_df["shard", "slot"]
    ) == _expected_shard_positions(len(rows), 16)
    expected, actual = (
        df.drop("shard", "slot", "tags").collect() for df in (docs, written_df)
    )
    assert Counter(expected) == Counter(actual)


def test_shuffle_handles_empty_input(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []
