"""Assign rows to splits, batches and epochs. ``key`` must name a unique, non-null column."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, seeded_hash
from featurelab.operators.ordering import Ordering

TRAIN, VAL, TEST = "train", "val", "test"
SPLITS = (TRAIN, VAL, TEST)
TRAIN_SHARE, VAL_SHARE = 0.7, 0.15


def split_sizes(
    row_count: int, train: float = TRAIN_SHARE, val: float = VAL_SHARE
) -> dict[str, int]:
    """Return the row count per split. Train and val are rounded down; test gets the remainder."""
    if min(train, val) < 0 or train + val > 1:
        raise ValueError(
            "the train and val shares must not be negative or add up to more than 1"
        )
    train_size = math.floor(train * row_count)
    val_size = math.floor(val * row_count)
    return {TRAIN: train_size, VAL: val_size, TEST: row_count - train_size - val_size}


def _split_offsets(sizes: dict[str, int]) -> tuple[int, int]:
    return sizes[TRAIN], sizes[TRAIN] + sizes[VAL]


def _split_name(position: Column, val_start: object, test_start: object) -> Column:
    return (
        F.when(position >= test_start, TEST)
        .when(position >= val_start, VAL)
        .otherwise(TRAIN)
    )


@dataclass(frozen=True)
class OrderedSplit:
    """Contiguous train, val and test splits of exact ``sizes``, in key order.

    Fitting looks up only the val and test boundary keys. The full rows are never shuffled, and
    splits are selected with key comparisons that allow predicate pushdown.
    """

    key: str
    sizes: dict[str, int]
    val_start: Any
    test_start: Any

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, train: float = TRAIN_SHARE, val: float = VAL_SHARE
    ) -> OrderedSplit:
        ordering = Ordering(df.select(key), [key])
        sizes = split_sizes(ordering.row_count, train, val)
        return cls(key, sizes, *ordering.keys_at(_split_offsets(sizes)))

    def rows(self, df: DataFrame, *splits: str) -> DataFrame:
        """Filter ``df`` to the given splits and add a ``split`` column."""
        key = F.col(self.key)
        before_val, before_test = (
            F.lit(True) if start is None else key < start
            for start in (self.val_start, self.test_start)
        )
        predicates = {
            TRAIN: before_val,
            VAL: ~before_val & before_test,
            TEST: ~before_test,
        }
        filtered = df.filter(reduce(or_, (predicates[split] for split in splits)))
        return filtered.withColumn(
            "split", _split_name(key, self.val_start, self.test_start)
        )


def with_split_indices(
    df: DataFrame, key: str, train: float = TRAIN_SHARE, val: float = VAL_SHARE
) -> DataFrame:
    """Add ``split``, a global ``row_index`` and a per-split ``split_index``, both 0-based."""
    ordering = Ordering(df, [key])
    return split_by_row_index(
        ordering.number().drop("group_size"), ordering.row_count, train, val
    )


def split_by_row_index(
    df: DataFrame, row_count: int, train: float = TRAIN_SHARE, val: float = VAL_SHARE
) -> DataFrame:
    """Add ``split`` and a per-split ``split_index``, given a contiguous 0-based ``row_index``."""
    val_start, test_start = _split_offsets(split_sizes(row_count, train, val))
    index = F.col("row_index")
    start = (
        F.when(index >= test_start, test_start)
        .when(index >= val_start, val_start)
        .otherwise(0)
    )
    columns = {
        "split": _split_name(index, val_start, test_start),
        "split_index": index - start,
    }
    return df.withColumns(columns)


def batch_number(index: Column, batch_size: int) -> Column:
    """Return the 0-based batch number for a 0-based row index. A partial final batch is kept."""
    return F.call_function("div", index, F.lit(batch_size))


def assign_batches(df: DataFrame, batch_size: int) -> DataFrame:
    """Add ``batch_no`` and its row count, ``batch_rows``, to the output of ``Ordering.number``."""
    batch_no = batch_number(F.col("row_index"), batch_size)
    batch_rows = F.least(
        F.col("group_size") - batch_no * batch_size, F.lit(batch_size)
    ).cast("int")
    return df.withColumns({"batch_no": batch_no, "batch_rows": batch_rows})


def shuffle_rows(
    df: DataFrame,
    key: str,
    epochs: int,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Repeat the rows for each 1-based ``epoch``, numbered by ``Ordering`` in a new random order.

    Pass ``row_count`` if it is known to save a scan.
    """
    hashed_df = df.withColumn("epoch", _explode_range(1, epochs)).withColumn(
        "_draw", seeded_hash(seed, "shuffle", F.col("epoch"), F.col(key))
    )
    total_rows = epochs * (df.count() if row_count is None else row_count)
    ordering = Ordering(
        hashed_df, ["_draw", key], by=["epoch"], hashed=True, row_count=total_rows
    )
    return ordering.number().drop("_draw")


def repeat_rows(df: DataFrame, key: str, copies: int) -> DataFrame:
    """Repeat the key-ordered table ``copies`` times with ``copy_no`` and a global ``row_index``."""
    repeated = (
        Ordering(df, [key]).number().withColumn("copy_no", _explode_range(0, copies))
    )
    index = F.col("copy_no") * F.col("group_size") + F.col("row_index")
    return repeated.withColumn("row_index", index).drop("group_size")


def _explode_range(start: int, count: int) -> Column:
    if count < 1:
        raise ValueError("at least one copy or epoch is needed")
    return F.explode(F.sequence(F.lit(start), F.lit(start + count - 1)))
