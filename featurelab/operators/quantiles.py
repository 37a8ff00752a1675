"""Per-group quantiles, either exact or within a given rank error. Nulls are ignored."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.ordering import Ordering
from featurelab.runtime.storage import checkpoint

# Spark's built-in exact percentile holds all of a group's distinct values in one task's memory.
MAX_VALUES_IN_MEMORY = 200_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact ``quantiles`` per group, ignoring rows with a null value or grouping key.

    Quantile ``p`` of ``n`` values is linearly interpolated at index ``p * (n - 1)``. Equal values
    are pre-aggregated before the shuffle, and high-cardinality data is ranked using range
    partitioning. ``weight`` names an optional frequency weight column.
    """
    row_weight = (F.col(weight) if weight else F.lit(1)).alias("_rows")
    values = df.select(*by, F.col(column).cast("double").alias("_value"), row_weight)
    for name in values.columns:
        values = values.filter(F.col(name).isNotNull())
    counts = checkpoint(
        values.groupBy(*by, "_value").agg(F.sum("_rows").alias("_rows"))
    )

    if counts.count() <= MAX_VALUES_IN_MEMORY:
        quantiles = F.percentile("_value", list(probabilities), F.col("_rows"))
        return counts.groupBy(*by).agg(quantiles.alias("quantiles"))
    ranked = Ordering(counts, ["_value"], by, weight="_rows").number()
    return ranked.groupBy(*by).agg(
        F.array(*map(_interpolate, probabilities)).alias("quantiles")
    )


def _interpolate(probability: float) -> Column:
    position = (F.col("group_size") - 1) * float(probability)
    lower, upper = (
        F.max(F.when(F.col("row_index") <= round_fn(position), F.col("_value")))
        for round_fn in (F.floor, F.ceil)
    )
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def approximate_quantiles(
    value: Column, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an aggregate that estimates quantiles within a relative error of ``rank_error``.

    The error is in rank, as a fraction of the count. The aggregate merges fixed-size sketches, so
    it needs a single pass and little memory at any scale.
    """
    return F.percentile_approx(value, list(probabilities), math.ceil(2 / rank_error))


def group_medians(
    df: DataFrame, column: str, by: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    """Compute each group's ``median``: exact by default, approximate if ``rank_error`` is given."""
    if rank_error is None:
        medians = exact_quantiles(df, column, [0.5], by)
    else:
        estimate = approximate_quantiles(
            F.col(column).cast("double"), [0.5], rank_error
        )
        medians = (
            df.dropna(subset=[*by, column])
            .groupBy(*by)
            .agg(estimate.alias("quantiles"))
        )
    return medians.select(*by, F.col("quantiles")[0].alias("median"))
