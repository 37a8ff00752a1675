"""Hash words to 64-bit keys directly from the text buffer, without allocating a string per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from featurelab.llm.arrow_text import flatten_bytes

_SPACES = np.uint64(0x2020202020202020)
_PREFIX_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
# Hashing is vectorized over 8-byte chunks. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64


def compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key of every ASCII-lowercased word and the word count of each text."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " " * 8
    )
    content, offsets = flatten_bytes(padded)
    in_word = (content != 0x20) & ((content < 0x09) | (content > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Only a space XORs to 0, so a zero-padded short chunk cannot collide with a longer one.
        return (uint64_view[positions] ^ _SPACES) & _PREFIX_MASKS.take(
            remaining, mode="clip"
        )

    keys, pending = _mix64(read_chunks(starts, lengths)), np.flatnonzero(lengths > 8)
    for chunk_offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - chunk_offset
        keys[pending] = _mix64(
            keys[pending] + read_chunks(starts[pending] + chunk_offset, remaining)
        )
        pending = pending[remaining > 8]
    keys[pending] = [
        xxhash.xxh3_64_intdigest(content[starts[n] : ends[n]]) for n in pending
    ]
    return keys, np.diff(np.searchsorted(starts, offsets))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer. It is bijective, and only 0 maps to 0."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
