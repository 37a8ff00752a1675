"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FOLD_CHUNK_SIZE = 256


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents by id hash. Returns false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(0)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an int array, such as a running sum or maximum.

    0 must be the identity of ``combine``. A fold copies its accumulator at every step, so long
    arrays are processed in small chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_FOLD_CHUNK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _FOLD_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        initial_values = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        return F.zip_with(
            chunks,
            initial_values,
            lambda chunk, initial: F.slice(scan(chunk, initial), 2, _FOLD_CHUNK_SIZE),
        )

    return F.flatten(bind_once(bind_once(values, split_into_chunks), scan_chunks))
