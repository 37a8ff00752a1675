"""Column profiling. Only nulls count as missing; see ``columns.missing_to_null``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.columns import named, stack_columns, summarize_columns
from featurelab.operators.ordering import head_rows, tail_rows
from featurelab.operators.quantiles import approximate_quantiles, exact_quantiles
from featurelab.runtime.bounded import collect_bounded, nested_literal, create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, row count and ``missing`` count."""
    dtypes = dict(df.dtypes)
    return summarize_columns(
        df,
        df.columns,
        lambda name: {
            "column_no": F.lit(df.columns.index(name) + 1),
            "data_type": F.lit(dtypes[name]),
            "row_count": F.count("*"),
            "missing": F.count_if(named(name).isNull()),
        },
    )


def profile_imputation(before: DataFrame, after: DataFrame) -> DataFrame:
    """Profile ``before``, reporting missing counts before and after imputation.

    ``after`` only needs the imputed columns; the others keep their original count.
    """
    missing_after = profile_table(after).select(
        "column_name", F.col("missing").alias("missing_after")
    )
    return (
        profile_table(before)
        .withColumnRenamed("missing", "missing_before")
        .join(missing_after, "column_name", "left")
        .withColumn("missing_after", F.coalesce("missing_after", "missing_before"))
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by key, with ``side`` and a 1-based ``row_no``."""

    def number_rows(side: str, rows: DataFrame) -> DataFrame:
        sorted_rows = F.sort_array(
            F.collect_list(F.struct(key, F.struct("*").alias("row")))
        )
        exploded = rows.agg(sorted_rows["row"].alias("rows")).select(
            F.posexplode("rows")
        )
        return exploded.select(
            F.lit(side).alias("side"), (F.col("pos") + 1).alias("row_no"), "col.*"
        )

    return number_rows("head", head_rows(df, key, n)).union(
        number_rows("tail", tail_rows(df, key, n))
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample (``std_value``) and population std, min and max."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = named(name).cast("double")
        return {
            "value_count": F.count(value),
            "mean_value": F.avg(value),
            "population_std": F.stddev_pop(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    # Special-case constant columns so that floating-point error is not reported as variance.
    is_constant = F.col("min_value") == F.col("max_value")
    count = F.col("value_count")
    return (
        summarize_columns(df, columns, build_aggregates)
        .withColumns(
            {
                "mean_value": F.when(is_constant, F.col("min_value")).otherwise(
                    F.col("mean_value")
                ),
                "population_std": F.when(is_constant, 0.0).otherwise(
                    F.col("population_std")
                ),
            }
        )
        .withColumn(
            "std_value",
            F.col("population_std") * F.sqrt(F.try_divide(count, count - 1)),
        )
    )


def _quartile_columns() -> list[Column]:
    return [F.col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample std, min, max and exact interpolated quartiles."""
    values = stack_columns(df, columns)
    quartiles = exact_quantiles(
        values, "value", list(QUARTILES.values()), by=["column_name"]
    )
    summary_columns = [
        "column_name",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
    ]
    return (
        column_moments(df, columns)
        .join(quartiles, "column_name", "left")
        .select(*summary_columns, *_quartile_columns(), "max_value")
    )


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Estimate each column's quartiles within ``rank_error`` in a single pass.

    The result also includes the exact count, min and max.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = named(name).cast("double")
        return {
            "value_count": F.count(value),
            "min_value": F.min(value),
            "quantiles": approximate_quantiles(
                value, list(QUARTILES.values()), rank_error
            ),
            "max_value": F.max(value),
        }

    return summarize_columns(df, columns, build_aggregates).select(
        "column_name", "value_count", "min_value", *_quartile_columns(), "max_value"
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute ``row_count`` in equal-width bins between each column's finite min and max.

    Columns with no finite values are omitted. Empty bins are kept, the last bin includes its upper
    edge, and the range of a constant column is extended by 0.5 on each side.
    """
    return weighted_histograms(
        stack_columns(df, columns).withColumn("row_count", F.lit(1)), bins
    )


def weighted_histograms(values: DataFrame, bins: int = 20) -> DataFrame:
    """Compute ``histograms`` from ``(column_name, value, row_count)`` rows, scanning them twice."""
    value = F.col("value").cast("double")
    finite_values = values.filter(F.abs(value) < float("inf"))
    min_max = finite_values.groupBy("column_name").agg(
        F.array(F.min(value), F.max(value)).alias("ends")
    )
    column_bounds = {}
    for row in collect_bounded(min_max, 10_000, "columns to count in bins"):
        low, high = row["ends"]
        column_bounds[row["column_name"]] = (
            (low - 0.5, high + 0.5) if low == high else (low, high)
        )

    bounds = nested_literal(column_bounds, "map<string,array<double>>")[
        F.col("column_name")
    ]
    low, width = bounds[0], bounds[1] - bounds[0]
    bin_no = F.least(
        F.floor(F.try_divide(bins * (value - low), width)), F.lit(bins - 1)
    )
    empty_bins = create_local_df(
        values.sparkSession,
        [(name, i, 0) for name in column_bounds for i in range(bins)],
        "column_name string, bin_no int, row_count bigint",
    )
    return (
        finite_values.select(
            "column_name", bin_no.cast("int").alias("bin_no"), "row_count"
        )
        .unionByName(empty_bins)
        .groupBy("column_name", "bin_no")
        .agg(
            (low + F.col("bin_no") * width / bins).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * width / bins).alias("bin_high"),
            F.sum("row_count").alias("row_count"),
        )
    )
