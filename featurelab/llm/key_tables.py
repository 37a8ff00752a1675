"""Distributed lookup of hashed 64-bit keys in a Spark table that may not fit on one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.arrow_text import iter_chunks
from featurelab.llm.packed_counts import hash_to_bucket, pack_by_bucket, unpack

_FILTER_SLICES = 64
_MIN_FILTER_BYTES = 2**24
_MAX_FILTER_BYTES = 2**27
_BYTES_AT_ONCE = 2**23
# Number of consecutive rows per page. Lookup requests and responses are batched by page.
_PAGE_ROWS = 2**14


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter: no false negatives, and a false positive rate that grows as it fills.

    Sized at one byte per key, clamped to between 16 MB and 128 MB.
    """

    words: np.ndarray

    @classmethod
    def of(cls, table: DataFrame) -> BloomFilter:
        """Build a filter from the ``key`` column. Tasks build its slices, so no key is collected."""
        num_bytes = min(max(table.count(), _MIN_FILTER_BYTES), _MAX_FILTER_BYTES)
        words_per_slice = -(-num_bytes // (8 * _FILTER_SLICES))

        def build_slice(
            group_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            words = np.zeros(words_per_slice, np.uint64)
            for batch in batches:
                keys = unpack(batch["keys"], np.uint64)[0]
                word_idx, masks = _bloom_positions(
                    keys, _FILTER_SLICES * words_per_slice
                )
                np.bitwise_or.at(words, word_idx % words_per_slice, masks)
            yield pa.record_batch(
                pack_by_bucket(np.full(len(words), group_key[0].as_py()), words=words)
            )

        by_slice = pack_table(table, [], _FILTER_SLICES).groupBy("bucket")
        slices = by_slice.applyInArrow(
            build_slice, "bucket int, words binary"
        ).toArrow()
        words = np.zeros((_FILTER_SLICES, words_per_slice), np.uint64)
        for bucket, slice_bytes in zip(*slices.columns):
            words[bucket.as_py()] = np.frombuffer(slice_bytes.as_buffer(), np.uint64)
        return cls(words.ravel())

    def passes(self, keys: np.ndarray) -> np.ndarray:
        word_idx, masks = _bloom_positions(keys, len(self.words))
        return self.words.take(word_idx) & masks == masks


class LocalWeights:
    """An in-memory partition of a weight table. Weights of duplicate keys are summed."""

    def __init__(self, keys: np.ndarray, columns: Sequence[np.ndarray]):
        codes, unique_keys = pd.factorize(keys)
        self.keys = pd.Index(unique_keys)
        self.columns = [
            np.bincount(codes, column, len(unique_keys)) for column in columns
        ]

    def sums(
        self, keys: np.ndarray, group_ids: np.ndarray, num_groups: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a mask of the matched keys and, for each column, their weights summed by group."""
        indices = self.keys.get_indexer(keys)
        matched = indices >= 0
        indices, group_ids = indices[matched], group_ids[matched]
        sums = (
            np.bincount(group_ids, column[indices], num_groups)
            for column in self.columns
        )
        return matched, [column.astype(np.float64) for column in sums]


def sum_weights(
    df: DataFrame, packed_df: DataFrame, weight_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """For each ``row`` number, sum the columns of a ``pack_table`` result over the row's ``keys``.

    This is a join in which both sides and the results are shuffled as packed binary. A task holds
    one bucket of the table in memory at a time and probes it with each page's keys. Another task
    incrementally aggregates a page's partial sums. Rows whose sums are all 0 are omitted.
    """
    num_cols, page_rows = len(weight_cols), _PAGE_ROWS
    index_dtype = np.min_scalar_type(page_rows * num_cols)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _iter_group_slices(
            iter_chunks(batches), lambda chunk: chunk["row"].to_numpy() // page_rows
        )
        for page, chunks in groupby(runs, itemgetter(0)):
            for block in _coalesce_batches(chunk for _, chunk in chunks):
                keys, offsets = unpack(block["keys"], np.uint64)
                row_idx = (block["row"].to_numpy() % page_rows).astype(index_dtype)
                if len(keys):
                    requests = _pack_messages(
                        num_buckets, keys, lines=np.repeat(row_idx, np.diff(offsets))
                    )
                    yield requests.append_column(
                        "page", pa.array(np.full(len(requests), page))
                    )

    def probe_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _iter_group_slices(batches, lambda batch: batch["turn"].to_numpy())
        for _, bucket_runs in groupby(runs, lambda run: run[0] // 2):
            build_batches, weights = [], None
            for sort_key, run in bucket_runs:
                if sort_key % 2 == 0:
                    build_batches.append(run)
                elif build_batches:
                    if weights is None:
                        build_table = pa.Table.from_batches(build_batches)
                        columns = [
                            unpack(build_table[name], np.float64)[0]
                            for name in weight_cols
                        ]
                        weights = LocalWeights(
                            unpack(build_table["keys"], np.uint64)[0], columns
                        )
                    yield _lookup_weight_sums(weights, run, index_dtype)

    def aggregate_page(
        group_key: tuple, responses: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((page_rows, num_cols))
        for batch in responses:
            cells = unpack(batch["cells"], index_dtype)[0]
            sums = unpack(batch["sums"], np.float64)[0]
            totals += np.bincount(cells, sums, totals.size).reshape(totals.shape)
        row_idx = np.flatnonzero(totals.any(axis=1))
        row_numbers = group_key[0].as_py() * page_rows + row_idx
        yield pa.record_batch([row_numbers, *totals[row_idx].T], ["row", *weight_cols])

    requests_df = df.select("row", "keys").mapInArrow(
        build_requests, "bucket int, keys binary, lines binary, page bigint"
    )
    return (
        requests_df.unionByName(packed_df, allowMissingColumns=True)
        # Sort each bucket's build-side rows (even ``turn``) just before its lookup requests (odd).
        .withColumn("turn", 2 * F.col("bucket") + F.col("page").isNotNull().cast("int"))
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("turn")
        .mapInArrow(probe_buckets, "page bigint, cells binary, sums binary")
        .groupBy("page")
        .applyInArrow(
            aggregate_page,
            ", ".join(["row bigint", *(f"{name} double" for name in weight_cols)]),
        )
    )


def _lookup_weight_sums(
    weights: LocalWeights, requests: pa.RecordBatch, index_dtype: np.dtype
) -> pa.RecordBatch:
    """Return each request's nonzero sums and their flat (row, column) indices within the page."""
    keys, offsets = unpack(requests["keys"], np.uint64)
    row_idx = unpack(requests["lines"], index_dtype)[0]
    is_group_start = np.append(True, row_idx[1:] != row_idx[:-1])
    is_group_start[offsets[:-1]] = True
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    sums = np.column_stack(weights.sums(keys, group_ids, len(group_starts))[1])
    group_idx, col_idx = np.nonzero(sums)
    request_idx = np.repeat(
        np.arange(len(requests)),
        np.diff(group_ids[offsets[:-1]], append=len(group_starts)),
    )
    cells = (row_idx[group_starts][group_idx] * sums.shape[1] + col_idx).astype(
        index_dtype
    )
    responses = pack_by_bucket(
        request_idx[group_idx], cells=cells, sums=sums[group_idx, col_idx]
    )
    return pa.record_batch(
        {"page": requests["page"].take(responses.pop("bucket")), **responses}
    )


def _bloom_positions(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the filter and the mask of its three bits in that word."""
    one = np.uint64(1)
    masks = one << (keys & 63) | one << (keys >> 6 & 63) | one << (keys >> 12 & 63)
    return hash_to_bucket(keys, words), masks


def pack_table(
    table: DataFrame, weight_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Pack ``key`` and ``weight_cols`` into binary columns, each row for one hash ``bucket``."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches):
            columns = {
                name: block[name].to_numpy().astype(np.float64) for name in weight_cols
            }
            yield _pack_messages(
                num_buckets, block["key"].to_numpy().view(np.uint64), **columns
            )

    schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in ("keys", *weight_cols))]
    )
    return table.select("key", *weight_cols).mapInArrow(pack_partition, schema)


def _pack_messages(
    num_buckets: int, keys: np.ndarray, **arrays: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = hash_to_bucket(keys, num_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    sorted_arrays = {name: values[order] for name, values in arrays.items()}
    return pa.record_batch(
        pack_by_bucket(bucket_ids[order], keys=keys[order], **sorted_arrays)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``_BYTES_AT_ONCE`` bytes."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= _BYTES_AT_ONCE:
            block = pa.Table.from_batches(pending)
            pending = []
            pending_bytes = 0
            yield block
    if pending_bytes:
        yield pa.Table.from_batches(pending)


def _iter_group_slices(
    batches: Iterable[pa.RecordBatch],
    get_group_ids: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield slices of consecutive rows with the same group id. Ids must be non-negative."""
    for batch in batches:
        group_ids = get_group_ids(batch)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_ids, prepend=-1)), len(group_ids)]
        ):
            yield int(group_ids[start]), batch.slice(start, end - start)
