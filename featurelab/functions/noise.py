"""Deterministic noise injection for token lists.

Edits are sequential: each applies to the result of the previous one. A SQL fold would copy the
whole list at every step, which is quadratic in text length, so edits run on Arrow batches instead.
Each row's edits are seeded by its 64 random ``bits`` (see ``draws.seeded_hash``). Shorter edit
sequences are therefore prefixes of longer ones, so one sequence yields several noise levels.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import (
    enumerate_elements,
    lengths_to_offsets,
    get_list_offsets,
    to_matrix,
)

# Minimum list length for each noise type; shorter lists are left unchanged.
MIN_TOKENS_TO_EDIT = 2
MIN_TOKENS_TO_SWAP = 4

REPLACE, DELETE, DUPLICATE = range(3)
EDIT_COUNTS = ("replacements", "deletions", "duplications")
_GROWTH = np.array([0, -1, 1])
_BLOCK_TOKENS = 8192
_TOKENS_AT_ONCE = 2**17


def replace_token(tokens: Column, pos: Column, replacement: Column) -> Column:
    """Replace the token at 0-based ``pos`` with ``replacement``."""
    return F.array_insert(delete_token(tokens, pos), pos + 1, replacement)


def delete_token(tokens: Column, pos: Column) -> Column:
    """Delete the token at 0-based ``pos``."""
    return F.concat(F.slice(tokens, 1, pos), F.slice(tokens, pos + 2, F.size(tokens)))


def duplicate_token(tokens: Column, pos: Column) -> Column:
    """Insert an adjacent copy of the token at 0-based ``pos``."""
    return F.array_insert(tokens, pos + 1, F.get(tokens, pos))


def planned_edits(
    token_count: Column, level: Column | float, min_edits: int = 1
) -> Column:
    """Return ``floor(token_count * level)``, with a minimum of ``min_edits``."""
    return F.greatest(
        F.floor(token_count.cast("double") * level), F.lit(min_edits)
    ).cast("int")


def edit_tokens(
    tokens: Column, edits: Column, bits: Column, words: Sequence[str]
) -> Column:
    """Replace, delete or duplicate a token ``edits`` times, stopping once only one token is left.

    The position, operation and replacement (from ``words``) are sampled uniformly. Returns a
    struct of the edited ``tokens`` and the ``EDIT_COUNTS`` fields.
    """
    return edited_versions(tokens, [edits], bits, words)[0]


def edited_versions(
    tokens: Column, edits: Sequence[Column], bits: Column, words: Sequence[str]
) -> Column:
    """Return an array of ``edit_tokens`` results, one per count. ``edits`` must be ascending."""
    pool = pa.array(words, pa.string())

    def edit(lists: pa.Array, counts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _corrupt_in_chunks(partial(_edit_batch, pool=pool), lists, counts, seeds)

    fields = ", ".join(f"{name}: int" for name in EDIT_COUNTS)
    return_type = f"array<struct<tokens: array<string>, {fields}>>"
    return F.arrow_udf(edit, return_type)(
        tokens, F.array(*map(F.zeroifnull, edits)), bits
    )


def swap_tokens(tokens: Column, swaps: Column, bits: Column) -> Column:
    """Swap two distinct, uniformly sampled positions ``swaps`` times, skipping short lists."""
    return swapped_versions(tokens, [swaps], bits)[0]


def swapped_versions(tokens: Column, swaps: Sequence[Column], bits: Column) -> Column:
    """Return an array of ``swap_tokens`` results, one per count. ``swaps`` must be ascending."""

    def swap(lists: pa.Array, counts: pa.Array, seeds: pa.Array) -> pa.Array:
        return _corrupt_in_chunks(_swap_batch, lists, counts, seeds)

    counts = F.array(*map(F.zeroifnull, swaps))
    return F.arrow_udf(swap, "array<array<string>>")(tokens, counts, bits)


def _corrupt_in_chunks(
    corrupt: Callable[..., list[pa.Array]],
    lists: pa.Array,
    counts: pa.Array,
    bits: pa.Array,
) -> pa.Array:
    """Generate each row's corrupted versions in chunks of about ``_TOKENS_AT_ONCE`` tokens.

    Intermediate arrays are many times larger than the input. Rows are never split across chunks.
    """
    counts, bits = to_matrix(counts), bits.to_numpy()
    starts = np.flatnonzero(
        np.diff(get_list_offsets(lists)[:-1] // _TOKENS_AT_ONCE, prepend=-1)
    )
    slices = (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(lists)]))
    return pa.concat_arrays(
        [_zip_versions(corrupt(lists[s], counts[s], bits[s])) for s in slices]
    )


def _zip_versions(versions: list[pa.Array]) -> pa.Array:
    """Zip equal-length arrays into one list per row."""
    combined = pa.concat_arrays(versions)
    order = np.arange(len(combined)).reshape(len(versions), -1).T.ravel()
    offsets = np.arange(0, len(combined) + 1, len(versions))
    return pa.ListArray.from_arrays(
        offsets, combined.take(order) if versions[1:] else combined
    )


def _draw(bits: np.ndarray, counter: np.ndarray, bound: np.ndarray | int) -> np.ndarray:
    """Return the SplitMix64 output at ``counter`` for each seed in ``bits``, modulo ``bound``."""
    state = bits.astype(np.uint64) + (counter + 1).astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> 31)) % np.asarray(bound, np.uint64)).astype(np.int64)


def _sample_edits(lengths: np.ndarray, counts: np.ndarray, bits: np.ndarray):
    """Return the row index, step, operation and position of each edit to apply.

    The operations alone determine the list length at each step, so no edits need to be applied.
    """
    row, step = enumerate_elements(counts)
    row_start = np.arange(len(row)) - step

    def exclusive_row_cumsum(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[row_start]

    op = _draw(bits[row], 3 * step, len(EDIT_COUNTS))
    length = lengths[row] + exclusive_row_cumsum(_GROWTH[op])
    too_short = length < MIN_TOKENS_TO_EDIT
    is_valid = ~too_short & (exclusive_row_cumsum(too_short) == 0)
    row, step = row[is_valid], step[is_valid]
    return row, step, op[is_valid], _draw(bits[row], 3 * step + 1, length[is_valid])


def _build_index_blocks(offsets: np.ndarray) -> list[list[array]]:
    """Split each list's token indices into blocks, so an edit only shifts elements in one block."""
    indices = array("q", np.arange(offsets[-1], dtype=np.int64).tobytes())
    return [
        [
            indices[i : min(i + _BLOCK_TOKENS, end)]
            for i in range(start, end, _BLOCK_TOKENS)
        ]
        for start, end in pairwise(offsets.tolist())
    ]


def _apply_edits(
    row_blocks: list[list[array]], edits: Iterable[tuple[int, int, int, int]]
) -> None:
    for row, op, pos, replacement_idx in edits:
        for block in row_blocks[row]:
            if pos < len(block):
                break
            pos -= len(block)
        if op == REPLACE:
            block[pos] = replacement_idx
        elif op == DELETE:
            del block[pos]
        else:
            block.insert(pos, block[pos])


def _edit_batch(
    lists: pa.Array, counts: np.ndarray, bits: np.ndarray, pool: pa.Array
) -> list[pa.Array]:
    tokens = lists.flatten()
    offsets = get_list_offsets(lists)
    row, step, op, pos = _sample_edits(np.diff(offsets), counts[:, -1], bits)
    if len(row) and not len(pool):
        raise ValueError("semantic noise needs a vocabulary with at least one word")
    replacement_idx = len(tokens) + _draw(bits[row], 3 * step + 2, len(pool))
    all_tokens = pa.concat_arrays([tokens, pool.cast(tokens.type)])
    row_blocks = _build_index_blocks(offsets)

    versions = []
    op_counts = np.zeros((len(lists), len(EDIT_COUNTS)), np.int32)
    for applied, target in pairwise([np.zeros(len(lists), int), *counts.T]):
        pending = (applied[row] <= step) & (step < target[row])
        _apply_edits(
            row_blocks,
            zip(*(arr[pending].tolist() for arr in (row, op, pos, replacement_idx))),
        )
        np.add.at(op_counts, (row[pending], op[pending]), 1)
        indices = np.frombuffer(b"".join(chain.from_iterable(row_blocks)), np.int64)
        new_offsets = lengths_to_offsets(np.diff(offsets) + op_counts @ _GROWTH)
        fields = [
            pa.ListArray.from_arrays(new_offsets, all_tokens.take(indices)),
            *op_counts.T.copy(),
        ]
        versions.append(pa.StructArray.from_arrays(fields, ["tokens", *EDIT_COUNTS]))
    return versions


def _swap_batch(
    lists: pa.Array, counts: np.ndarray, bits: np.ndarray
) -> list[pa.Array]:
    """Apply swaps step by step, vectorized across rows since their index ranges are disjoint."""
    offsets = get_list_offsets(lists)
    lengths = np.diff(offsets)
    indices = np.arange(offsets[-1])
    versions = []
    for applied, target in pairwise([np.zeros(len(lists), int), *counts.T]):
        row, local_step = enumerate_elements(
            np.where(lengths >= MIN_TOKENS_TO_SWAP, target - applied, 0)
        )
        step = applied[row] + local_step
        first = _draw(bits[row], 2 * step, lengths[row])
        second = (
            first + 1 + _draw(bits[row], 2 * step + 1, lengths[row] - 1)
        ) % lengths[row]
        pairs = (offsets[row] + [first, second])[:, np.argsort(local_step)]
        for start, end in pairwise(
            lengths_to_offsets(np.bincount(local_step)).tolist()
        ):
            indices[pairs[:, start:end]] = indices[pairs[::-1, start:end]]
        versions.append(
            pa.ListArray.from_arrays(offsets, lists.flatten().take(indices))
        )
    return versions
