"""Count 64-bit keys, such as hashed n-grams, without creating a Spark row per occurrence.

Each task pre-aggregates its keys and emits them as packed binary values, one per bucket of the key
space. A hot key therefore costs one entry per task, and each key adds only a few bytes to the
shuffle. Buckets are aggregated incrementally, so only their distinct keys are held in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from featurelab.llm.arrow_text import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    iter_chunks,
)
from featurelab.runtime.session import limit_arrow_batches

# Bounds on the amount of corpus text per bucket.
MIN_BUCKET_BYTES, MAX_BUCKET_BYTES = 2**22, 2**25
_TEXT_BYTES_PER_MESSAGE = 512
# Fibonacci hashing multiplier (2**64 / golden ratio), which spreads keys over the high bits.
SCATTER = np.uint64(0x9E3779B97F4A7C15)
_KEYS_AT_ONCE = 2**21
# Counts are shuffled as 32-bit integers, so a task flushes them before they can overflow.
_MAX_HELD_COUNT = 2**31


def choose_bucket_count(
    spark: SparkSession, text_bytes: int, bucket_bytes: int | None = None
) -> int:
    """Return a bucket count that uses every core and lets each bucket fit in task memory.

    Every map task emits a row for every bucket. Unless ``bucket_bytes`` is given, bucket size thus
    grows with the square root of the corpus size, keeping payloads much larger than row headers.
    """
    if bucket_bytes is None:
        target_bytes = math.isqrt(text_bytes * _TEXT_BYTES_PER_MESSAGE)
        bucket_bytes = min(max(target_bytes, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES)
    return max(spark.sparkContext.defaultParallelism, -(-text_bytes // bucket_bytes))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to equal-width range buckets, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_by_bucket(bucket: np.ndarray, **arrays: np.ndarray) -> dict[str, pa.Array]:
    """Pack each array into a binary column with one row per run of equal ``bucket`` values."""
    starts = np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1))
    offsets = np.append(starts, len(bucket))
    packed = {name: to_binary_array(values, offsets) for name, values in arrays.items()}
    return {"bucket": pa.array(bucket[starts], pa.int32()), **packed}


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type[np.number]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a packed column."""
    content, offsets = flatten_bytes(column)
    return content.view(dtype), offsets // np.dtype(dtype).itemsize


def count_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
    min_count: int = 1,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return exact ``(key, count)`` rows for keys that occur at least ``min_count`` times.

    ``extract_keys`` takes chunks of ``df``, whose last column is text, and returns uint64 keys.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _KeyCounter()
        for keys in _rebatch_keys(map(extract_keys, iter_chunks(batches, chunk_size))):
            counter.add(*np.unique(keys, return_counts=True))
            if (
                len(counter.keys) >= _KEYS_AT_ONCE
                or counter.counts.max() >= _MAX_HELD_COUNT
            ):
                yield counter.packed(num_buckets)
                counter = _KeyCounter()
        if len(counter.keys):
            yield counter.packed(num_buckets)

    def merge_counts(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _KeyCounter()
        for batch in bucket:
            counter.add(
                unpack(batch["keys"], np.uint64)[0],
                unpack(batch["counts"], np.uint32)[0],
            )
        mask = counter.counts >= min_count
        yield pa.record_batch(
            {"key": counter.keys[mask].view(np.int64), "count": counter.counts[mask]}
        )

    limit_arrow_batches(df.sparkSession)
    partial_df = df.mapInArrow(
        count_partition, "bucket int, keys binary, counts binary"
    )
    return partial_df.groupBy("bucket").applyInArrow(
        merge_counts, "key bigint, count bigint"
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    keys = first * SCATTER + second
    keys ^= keys >> 32
    keys *= SCATTER
    return keys ^ keys >> 29


def count_pairs(
    df: DataFrame,
    extract_pairs: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
    min_count: int,
) -> DataFrame:
    """Like ``count_keys`` for a two-column hash matrix; return ``(key, first, second, count)``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for flat in _rebatch_keys(
            extract_pairs(chunk).ravel() for chunk in iter_chunks(batches)
        ):
            ones = np.ones(len(flat) // 2, np.uint32)
            keys, first, second, counts = _merge_pair_counts(
                flat[::2], flat[1::2], ones, "quicksort"
            )
            bucket = hash_to_bucket(keys, num_buckets)
            yield pa.record_batch(
                pack_by_bucket(bucket, first=first, second=second, counts=counts)
            )

    def merge_counts(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = first = second = counts = np.empty(0, np.uint64)
        for batch in bucket:
            keys, first, second, counts = _merge_pair_counts(
                np.append(first, unpack(batch["first"], np.uint64)[0]),
                np.append(second, unpack(batch["second"], np.uint64)[0]),
                np.append(counts, unpack(batch["counts"], np.uint32)[0]),
                "stable",
            )
        mask = counts >= min_count
        columns = [
            column[mask].view(np.int64) for column in (keys, first, second, counts)
        ]
        yield pa.record_batch(columns, ["key", "first", "second", "count"])

    limit_arrow_batches(df.sparkSession)
    partial_df = df.mapInArrow(
        count_partition, "bucket int, first binary, second binary, counts binary"
    )
    schema = "key bigint, first bigint, second bigint, count bigint"
    return partial_df.groupBy("bucket").applyInArrow(merge_counts, schema)


def _merge_pair_counts(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts per distinct pair and return ``(keys, first, second, counts)`` sorted by key."""
    keys = hash_pairs(first, second)
    order = np.argsort(keys, kind=sort_kind)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.add.reduceat(counts[order], starts, dtype=counts.dtype)
    unique_idx = order[starts]
    return keys[starts], first[unique_idx], second[unique_idx], counts


class _KeyCounter:
    """Running counts of distinct keys, sorted by key in ascending order."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.counts = np.empty(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts for a non-empty array of keys. Presorted runs are merged, not re-sorted."""
        keys = np.append(self.keys, keys)
        counts = np.append(self.counts, counts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.keys, self.counts = keys[starts], np.add.reduceat(counts[order], starts)

    def packed(self, num_buckets: int) -> pa.RecordBatch:
        bucket = hash_to_bucket(self.keys * SCATTER, num_buckets)
        order = np.argsort(bucket, kind="stable")
        counts = self.counts.astype(np.uint32)[order]
        return pa.record_batch(
            pack_by_bucket(bucket[order], keys=self.keys[order], counts=counts)
        )


def _rebatch_keys(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into non-empty arrays of about ``_KEYS_AT_ONCE`` keys."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= _KEYS_AT_ONCE:
            keys = np.concatenate(buffer)
            buffer = []
            num_buffered = 0
            yield keys
    if num_buffered:
        yield np.concatenate(buffer)
