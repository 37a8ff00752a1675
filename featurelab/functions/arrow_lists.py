"""Conversions between Arrow list arrays and NumPy arrays for vectorized UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT_TYPES = {"float": np.float32, "double": np.float64}


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the total length."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def enumerate_elements(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each flattened element's row index and position in its list."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert lists to matrix rows. The lists must have equal lengths and no nulls."""
    values = lists.flatten()
    lengths = np.diff(get_list_offsets(lists))
    if lists.null_count or values.null_count or (lengths != lengths[0]).any():
        raise ValueError(
            "expected arrays of one length without nulls; validate the rows first"
        )
    return values.to_numpy().reshape(len(lists), lengths[0])


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert an ndarray to an Arrow list array, with one nesting level per trailing axis."""
    lists = pa.array(matrix.ravel())
    for length in matrix.shape[:0:-1]:
        lists = pa.ListArray.from_arrays(np.arange(0, len(lists) + 1, length), lists)
    return lists


def map_matrices(
    array_col: Column,
    func: Callable[[np.ndarray], np.ndarray],
    return_type: str,
    rows_per_chunk: int = 32,
) -> Column:
    """Apply a matrix function to a column of equal-length arrays.

    Processing small chunks keeps temporaries in the CPU cache and output batches small.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_chunk):
                yield from_matrix(func(to_matrix(batch.slice(start, rows_per_chunk))))

    return F.arrow_udf(apply, return_type)(array_col)


def pack_rows(array_col: Column, dtype: type[np.number]) -> Column:
    """Pack equal-length arrays as binary to avoid per-element transfer and caching overhead."""

    def pack(lists: pa.Array) -> pa.Array:
        matrix = to_matrix(lists).astype(dtype)
        row_type = pa.binary(matrix[0].nbytes)
        packed = pa.Array.from_buffers(
            row_type, len(matrix), [None, pa.py_buffer(matrix)]
        )
        return packed.cast(pa.binary())

    return F.arrow_udf(pack, "binary")(array_col)


def unpack_rows(packed: pa.Array, dtype: type[np.number]) -> np.ndarray:
    """Return a zero-copy matrix view of a batch of ``pack_rows`` values."""
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(packed), -1)
