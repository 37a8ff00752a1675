"""Imputers that fill nulls with values learned from the data. Non-null values are unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.levels import count_levels
from featurelab.operators.lookup import LookupTable
from featurelab.operators.quantiles import exact_quantiles, group_medians


@dataclass(frozen=True)
class GroupMedianImputer:
    """Fills nulls with the group median, unless a group key is null or the group has only nulls."""

    column: str
    medians: LookupTable

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        by: Sequence[str],
        rank_error: float | None = None,
    ) -> GroupMedianImputer:
        """Compute exact medians, or cheaper approximate ones if ``rank_error`` is given."""
        return cls(
            column, LookupTable.compute(group_medians(df, column, by, rank_error), by)
        )

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, column: str, by: Sequence[str], weight: str
    ) -> GroupMedianImputer:
        """Compute exact medians from pre-aggregated rows, with ``weight`` as the count column."""
        medians = exact_quantiles(counts_df, column, [0.5], by, weight)
        return cls(
            column,
            LookupTable.compute(
                medians.withColumn("quantiles", medians.quantiles[0]), by
            ),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        imputed = F.coalesce(self.column, "_median")
        return (
            self.medians.attach(df, "_median")
            .withColumn(self.column, imputed)
            .drop("_median")
        )


@dataclass(frozen=True)
class ModeImputer:
    """Fills nulls with the column's most frequent non-null value, if there is one."""

    column: str
    mode: Any

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        seen_by: str | None = None,
        weight: str | None = None,
    ) -> ModeImputer:
        """Compute the mode, breaking ties by smallest value or, if given, minimum ``seen_by``."""
        counts = count_levels(df, [column], seen_by, weight)
        mode_row = counts.orderBy(
            F.desc("row_count"), "first_seen" if seen_by else "value"
        ).first()
        return cls(column, mode_row["value"] if mode_row else None)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, F.coalesce(self.column, F.lit(self.mode)))
