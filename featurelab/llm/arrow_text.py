"""Helpers for vectorized text processing on executors, using Arrow batches as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from featurelab.functions.arrow_lists import lengths_to_offsets, get_list_offsets
from featurelab.operators.columns import named
from featurelab.runtime.session import limit_arrow_batches

CHUNK_BYTES = 2**19


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated string or binary bytes, and offsets ending with the total length."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from slices of ``data``; offsets count elements, not bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their starting byte offsets."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(data & 0xC0 != 0x80)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.cast(pa.large_binary()).dictionary_encode()
    unique_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    word_counts = np.diff(lengths_to_offsets(is_word)[get_list_offsets(token_lists)])
    return hashes[encoded.indices.to_numpy()[is_word]], word_counts


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose last column holds about ``chunk_size`` bytes or list elements.

    This bounds the size of a task's temporary arrays. Rows are never split across chunks.
    """
    for batch in batches:
        values = batch.columns[-1]
        offsets = (
            get_list_offsets(values)
            if pa.types.is_nested(values.type)
            else flatten_bytes(values)[1]
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + chunk_size)), len(batch)
            )
            yield batch.slice(start, end - start)
            start = end


def add_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    keep: Sequence[str] | None = None,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns computed by ``func(input_col)`` to the ``keep`` columns (default: all).

    ``output_ddl`` declares the new columns, which replace existing columns of the same name.
    """
    limit_arrow_batches(df.sparkSession)
    fields = StructType.fromDDL(output_ddl)
    keep = [
        n
        for n in (df.columns if keep is None else keep)
        if n.lower() not in fields.names
    ]
    input_df = df.select(*map(named, keep), input_col).toDF(
        *(f"_{n}" for n in range(len(keep) + 1))
    )
    schema = StructType([*input_df.schema.fields[:-1], *fields])
    names = schema.names
    types = [to_arrow_type(field.dataType) for field in fields]

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_size):
            *passthrough, values = chunk.columns
            results = [
                pa.array(column, dtype) for column, dtype in zip(func(values), types)
            ]
            yield pa.record_batch([*passthrough, *results], names)

    return input_df.mapInArrow(append_columns, schema).toDF(*keep, *fields.names)
