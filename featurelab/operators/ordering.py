"""Compute exact row indices without shuffling a whole table or group into one partition.

Keys are range-partitioned into ranges of similar size. A row's index is its range's offset (the
number of rows in earlier ranges) plus its index within the range. The range bounds are literals
in the query plan, so partitioning stays deterministic across task retries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.operators.columns import named
from featurelab.runtime.bounded import collect_bounded, nested_literal

MIN_RANGE_BYTES = 2**17
TARGET_RANGE_BYTES = 2**25
MAX_RANGES = 50_000
_RANGES_PER_TASK = 16
_SAMPLED_KEYS_PER_RANGE = 20


class Ordering:
    """Ranks the rows of ``keys`` by the ``order`` columns within each ``by`` group.

    These columns must be non-null and together form a unique key. Rows are range-partitioned on
    the first ``order`` column. ``weight`` names an optional frequency weight column. ``keys`` is
    scanned up to three times, so it should be cheap to read: a stored table or a checkpoint.

    ``row_bytes`` is the estimated size of a row to be numbered; wider rows get more ranges.
    Set ``hashed`` if the first ``order`` column is a 64-bit hash, to use uniform range bounds and
    skip the sampling scan. Passing a known ``row_count`` also saves a scan.
    """

    def __init__(
        self,
        keys: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
        row_bytes: int = 64,
        hashed: bool = False,
        row_count: int | None = None,
    ):
        self._keys = keys
        self._order = list(order)
        self._by = list(by)
        self._weight = weight
        self._key_type = keys.schema[order[0]].dataType.simpleString()
        self.row_count = keys.count() if row_count is None else row_count
        num_ranges = self._range_count(self.row_count * row_bytes)
        self.cuts = (
            _uniform_range_bounds(num_ranges)
            if hashed
            else self._sample_cuts(num_ranges)
        )

    def number(self, df: DataFrame | None = None) -> DataFrame:
        """Add ``row_index`` (the number of preceding rows in the group) and ``group_size``.

        ``df`` may be a wider table with the same keys; it defaults to ``keys``.
        """
        df = self._keys if df is None else df
        range_window = Window.partitionBy(*self._by, "_range").orderBy(*self._order)
        if self._weight is None:
            local_index = F.row_number().over(range_window) - 1
        else:
            running_window = range_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            local_index = F.sum(self._weight).over(running_window) - F.col(self._weight)
        indexed = df.withColumn("_range", self.range_number()).withColumn(
            "_place", local_index
        )
        row_index = (F.col("_offset") + F.col("_place")).alias("row_index")
        return self._with_offsets(indexed).select(
            *map(named, df.columns), row_index, "group_size"
        )

    def keys_at(self, indices: Sequence[int]) -> list[Any]:
        """Return the key at each 0-based index of an ungrouped ordering, or None if past the end.

        Only the ranges that contain a requested index are sorted.
        """
        key = self._order[0]
        predicate = F.lit(False)
        for range_id in {bisect_right(self._offsets, index) - 1 for index in indices}:
            predicate |= self._within(range_id)
        matched = self.number(self._keys.filter(predicate)).filter(
            F.col("row_index").isin(list(indices))
        )
        rows = collect_bounded(
            matched.select("row_index", key), len(indices), "keys at these places"
        )
        keys_by_index = {row["row_index"]: row[key] for row in rows}
        return [keys_by_index.get(index) for index in indices]

    def _range_count(self, total_bytes: int) -> int:
        num_partitions = int(
            self._keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_ranges = max(
            total_bytes // TARGET_RANGE_BYTES, num_partitions * _RANGES_PER_TASK
        )
        return min(num_ranges, total_bytes // MIN_RANGE_BYTES, MAX_RANGES)

    def _sample_cuts(self, num_ranges: int) -> list[Any]:
        if num_ranges < 2:
            return []
        key = self._order[0]
        sample_size = num_ranges * _SAMPLED_KEYS_PER_RANGE
        sample = self._keys.select(key).sample(
            min(1.0, sample_size / self.row_count), seed=0
        )
        keys = sorted(
            row[key] for row in collect_bounded(sample, 4 * sample_size, "sampled keys")
        )
        return sorted(
            {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
        )

    def range_number(self) -> Column:
        """Find the row's range ID (the number of bounds at or below its key) by binary search."""
        bounds = nested_literal(self.cuts, f"array<{self._key_type}>")
        key = F.col(self._order[0])
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def search_step(acc: Column, stride: Column) -> Column:
            candidate = acc + stride
            return F.when(F.get(bounds, candidate - 1) <= key, candidate).otherwise(acc)

        return F.aggregate(nested_literal(strides, "array<int>"), F.lit(0), search_step)

    def _within(self, range_id: int) -> Column:
        """Build a filter for one range, using plain comparisons to allow predicate pushdown."""
        if range_id > len(self.cuts):
            return F.lit(False)
        key = F.col(self._order[0])
        predicate = F.lit(True)
        if range_id > 0:
            predicate &= key >= self.cuts[range_id - 1]
        if range_id < len(self.cuts):
            predicate &= key < self.cuts[range_id]
        return predicate

    def _range_sizes(self) -> DataFrame:
        size = F.count("*") if self._weight is None else F.sum(self._weight)
        by_range = self._keys.groupBy(*self._by, self.range_number().alias("_range"))
        return by_range.agg(size.alias("_size"))

    @cached_property
    def _offsets(self) -> list[int]:
        """The start offset of each range in an ungrouped ordering, followed by the total count."""
        if not self.cuts and self._weight is None:
            return [0, self.row_count]
        sizes = [0] * (len(self.cuts) + 1)
        for row in collect_bounded(self._range_sizes(), len(sizes), "key ranges"):
            sizes[row["_range"]] = row["_size"]
        return list(accumulate(sizes, initial=0))

    def _with_offsets(self, df: DataFrame) -> DataFrame:
        if not self._by:
            offset = nested_literal(self._offsets, "array<bigint>")[F.col("_range")]
            size = F.lit(self._offsets[-1]).cast("bigint")
            return df.withColumns({"_offset": offset, "group_size": size})
        # This window holds at most one row per range, regardless of the group's size.
        group_window = Window.partitionBy(*self._by)
        offsets = self._range_sizes().select(
            *self._by,
            "_range",
            (
                F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
        return df.join(offsets, [*self._by, "_range"], "left")


def _uniform_range_bounds(num_ranges: int) -> list[int]:
    return [2**64 * i // num_ranges - 2**63 for i in range(1, num_ranges)]


def head_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in key order."""
    return df.orderBy(key).limit(n)


def tail_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows, in ascending key order."""
    return df.orderBy(F.desc(key)).limit(n).orderBy(key)
