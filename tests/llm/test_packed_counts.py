from collections import Counter

import numpy as np
import pytest

from featurelab.llm import packed_counts
from featurelab.llm.packed_counts import choose_bucket_count, count_keys
from featurelab.runtime.bounded import create_local_df
from tests.support import collect_sorted_rows, settings

KEYS_BY_ROW = [[-1, -1, n % 7, n * 2**54] if n % 10 else [] for n in range(400)]


def _collect_key_counts(spark, keys_by_row, tasks, min_count=1):
    def extract_keys(chunk):
        return np.array(" ".join(chunk["text"].to_pylist()).split(), np.int64).view(
            np.uint64
        )

    df = create_local_df(
        spark, [(" ".join(map(str, keys)),) for keys in keys_by_row], "text string"
    )
    return dict(
        collect_sorted_rows(
            count_keys(df.repartition(tasks), extract_keys, 3, min_count, chunk_size=50)
        )
    )


@pytest.mark.parametrize(
    ("keys_at_once", "max_held_count", "min_count"),
    [(2**21, 2**31, 1), (16, 2**31, 1), (64, 40, 2)],
)
def test_counts_are_exact_regardless_of_flush_thresholds(
    spark, monkeypatch, keys_at_once, max_held_count, min_count
):
    monkeypatch.setattr(packed_counts, "_KEYS_AT_ONCE", keys_at_once)
    monkeypatch.setattr(packed_counts, "_MAX_HELD_COUNT", max_held_count)
    counts = Counter(key for keys in KEYS_BY_ROW for key in keys)
    expected = {key: count for key, count in counts.items() if count >= min_count}
    assert _collect_key_counts(spark, KEYS_BY_ROW, 3, min_count) == expected


def test_hot_key_bucket_is_unpacked_one_batch_at_a_time(spark, monkeypatch):
    original_unpack = packed_counts.unpack

    def unpack_single_batch(column, dtype):
        if len(column) > 2:
            raise MemoryError("more than one batch at once")
        return original_unpack(column, dtype)

    monkeypatch.setattr(packed_counts, "unpack", unpack_single_batch)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert _collect_key_counts(spark, [[5, 5]] * 90, tasks=7) == {5: 180}


def test_bucket_size_scales_with_corpus_within_bounds(spark):
    sizes = [
        total // choose_bucket_count(spark, total) for total in (2**33, 2**39, 2**47)
    ]
    assert sizes == [
        packed_counts.MIN_BUCKET_BYTES,
        2**24,
        packed_counts.MAX_BUCKET_BYTES,
    ]
    assert choose_bucket_count(spark, 2**47, bucket_bytes=2**27) == 2**20
    assert choose_bucket_count(spark, 0) == spark.sparkContext.defaultParallelism


def test_rows_without_keys_produce_no_counts(spark):
    assert _collect_key_counts(spark, [[], []], tasks=3) == {}
