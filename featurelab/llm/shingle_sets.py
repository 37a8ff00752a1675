"""Build document shingle sets, rank shingles by document frequency and add prefix signatures.

One row per shingle would be many times the size of the corpus, so documents are hash-partitioned
into blocks instead. Each block requests the frequencies of its distinct shingles from hash-range
buckets, sending four bytes per shingle and receiving one byte for each, in the same order. Even a
shingle that occurs in every document costs its bucket only one entry per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import enumerate_elements, lengths_to_offsets
from featurelab.llm.arrow_text import to_binary_array, hash_words
from featurelab.llm.packed_counts import SCATTER, hash_to_bucket, pack_by_bucket, unpack
from featurelab.llm.prefix_signatures import PrefixScheme

_REQUEST_SCHEMA = "bucket int, shingles binary, counts binary, asker int"
_RESPONSE_SCHEMA = "asker int, bucket int, levels binary"
_SETS_SCHEMA = (
    "doc_id bigint, size bigint, commonness double, tokens binary, "
    "signatures array<bigint>, reaches array<bigint>"
)
_DOCUMENT_OVERHEAD = 200


def signed_sets(
    texts: DataFrame, chosen: DataFrame, blocks: int, width: int, scheme: PrefixScheme
) -> DataFrame:
    """Return the shingle set and signatures for each ``(doc_id, digest)`` in ``chosen``.

    Each document's ``text`` is looked up in ``texts``. ``size`` is the number of distinct shingles,
    and ``commonness`` is their mean frequency level. ``tokens`` packs the hashes of the shingles
    that also occur in other documents. A document with too few shared shingles to be similar to any
    other gets neither tokens nor signatures.
    """
    # Union the selected ids in as rows with null text to avoid an extra shuffle of the texts.
    combined_df = texts.unionByName(chosen, allowMissingColumns=True)
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    by_block = combined_df.withColumn("block", block_id).groupBy("block")

    def build_requests(docs: pa.Table) -> pa.Table:
        shingles, counts = np.unique(_shingle_block(docs, width)[1], return_counts=True)
        columns = pack_by_bucket(
            hash_to_bucket(shingles, blocks),
            shingles=shingles.astype(np.uint32),
            counts=counts.astype(np.uint32),
        )
        requester = pa.repeat(docs["block"][0], len(columns["bucket"]))
        return pa.table({**columns, "asker": requester})

    def compute_signatures(docs: pa.Table, responses: pa.Table) -> pa.Table:
        ids, shingles, sizes = _shingle_block(docs, width)
        levels = unpack(responses.sort_by("bucket")["levels"], np.uint8)[0]
        levels = levels[np.unique(shingles, return_inverse=True)[1]]
        return _with_signatures(ids, shingles, sizes, levels, scheme)

    requests_df = by_block.applyInArrow(build_requests, _REQUEST_SCHEMA)
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _RESPONSE_SCHEMA
    )
    return by_block.cogroup(responses_df.groupBy("asker")).applyInArrow(
        compute_signatures, _SETS_SCHEMA
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and per-text counts."""
    words, lengths = hash_words(texts)
    # Zero-pad each text so that shingles never span texts and a short text yields one shingle.
    words = np.insert(words, np.repeat(np.cumsum(lengths), width), 0)
    hashes = words
    for shift in range(1, width):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 29) * SCATTER + words[shift:]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    row_idx, position = enumerate_elements(counts)
    hashes = hashes[lengths_to_offsets(lengths + width)[row_idx] + position]

    offsets = lengths_to_offsets(counts).tolist()
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = (position == 0) | (hashes != np.roll(hashes, 1))
    return hashes[is_first], np.bincount(row_idx[is_first], minlength=len(texts))


def tile_weight() -> Column:
    """Return ``size`` plus a fixed overhead, so that capping a tile's weight also caps its rows."""
    return F.col("size") + _DOCUMENT_OVERHEAD


def build_bit_matrix(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bit matrix with one row per set and one column per token in at least two sets."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared, sizes = counts > 1, np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bits = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    bitmasks = np.uint64(1) << (columns % 64).astype(np.uint64)
    np.add.at(bits.ravel(), rows * bits.shape[1] + columns // 64, bitmasks)
    return bits


def _shingle_block(
    docs: pa.Table, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    keys = list(zip(docs["doc_id"].to_pylist(), docs["digest"].to_pylist()))
    has_text = docs["text"].is_valid().to_pylist()
    row_by_key = {key: row for row, key in enumerate(keys) if has_text[row]}
    rows = [row_by_key[key] for row, key in enumerate(keys) if not has_text[row]]
    selected = docs.take(pa.array(rows, pa.int64()))
    return selected["doc_id"], *build_shingle_sets(
        selected["text"].combine_chunks(), width
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Compute the frequency level of each requested shingle.

    Counts are summed for shingles whose 32-bit hashes collide. This is safe because prefix
    filtering only needs a consistent global order.
    """
    shingles, offsets = unpack(questions["shingles"], np.uint32)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, unpack(questions["counts"], np.uint32)[0])
    levels = to_binary_array(np.log2(totals).astype(np.uint8)[codes], offsets)
    return pa.table(
        {"asker": questions["asker"], "bucket": questions["bucket"], "levels": levels}
    )


def _with_signatures(
    ids: pa.Array,
    shingles: np.ndarray,
    sizes: np.ndarray,
    levels: np.ndarray,
    scheme: PrefixScheme,
) -> pa.Table:
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    sum_by_row = partial(np.bincount, minlength=len(sizes))
    shared_counts = sum_by_row(row_idx[levels > 0])
    shared_counts[shared_counts < scheme.least_overlap(sizes)] = 0
    mask = (levels > 0) & (shared_counts > 0)[row_idx]
    tokens = shingles[mask]
    levels = levels[mask]
    offsets = lengths_to_offsets(shared_counts)

    signatures = [None] * len(sizes)
    max_candidate_sizes = [None] * len(sizes)
    for i in np.flatnonzero(shared_counts):
        span = slice(offsets[i], offsets[i + 1])
        doc_signatures, max_candidate_sizes[i] = scheme.signatures(
            tokens[span], levels[span], int(sizes[i])
        )
        signatures[i] = doc_signatures.view(np.int64)
    return pa.table(
        {
            "doc_id": ids,
            "size": sizes,
            "commonness": sum_by_row(row_idx[mask], levels) / np.maximum(sizes, 1),
            "tokens": to_binary_array(tokens, offsets),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
            "reaches": pa.array(max_candidate_sizes, pa.list_(pa.int64())),
        }
    )
