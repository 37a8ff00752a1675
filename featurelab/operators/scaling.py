"""Z-score standardization using the population standard deviation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.columns import named
from featurelab.operators.profiling import column_moments
from featurelab.runtime.bounded import collect_bounded, nested_literal

_CHECK_DECIMALS = 6


@dataclass(frozen=True)
class Standardizer:
    """Scales columns to ``(value - mean) / std``. Constant columns map to 0; nulls stay null."""

    means: Mapping[str, float | None]
    stds: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Standardizer:
        rows = collect_bounded(column_moments(df, columns), len(columns), "columns")
        return cls(
            means={row["column_name"]: row["mean_value"] for row in rows},
            stds={row["column_name"]: row["population_std"] for row in rows},
        )

    def z_score(self, column: str) -> Column:
        value, std = named(column), self.stds[column]
        if std is None:
            return F.lit(None).cast("double")
        if std == 0:
            return F.when(value.isNotNull(), 0.0)
        return (value - self.means[column]) / std

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({column: self.z_score(column) for column in self.means})

    def check(self, scaled: DataFrame) -> DataFrame:
        """Report each column's fitted statistics and its mean and sample std in ``scaled``."""

        def lookup_statistic(statistic: Mapping[str, float | None]) -> Column:
            return nested_literal(dict(statistic), "map<string,double>")[
                F.col("column_name")
            ]

        return column_moments(scaled, list(self.means)).select(
            "column_name",
            "value_count",
            lookup_statistic(self.means).alias("fitted_mean"),
            lookup_statistic(self.stds).alias("fitted_std"),
            F.round("mean_value", _CHECK_DECIMALS).alias("scaled_mean"),
            F.round("std_value", _CHECK_DECIMALS).alias("scaled_std"),
        )
