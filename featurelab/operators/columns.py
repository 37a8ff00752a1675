"""Helpers for validating, selecting and reshaping DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the required columns: {', '.join(missing)}")


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the order given, skipping any that are missing from ``df``."""
    return df.select(*(named(name) for name in columns if name in df.columns))


def select_by_prefix(
    df: DataFrame, base_cols: Sequence[str], prefixes: Sequence[str]
) -> DataFrame:
    """Select ``base_cols``, then the columns matching each prefix in schema order."""
    prefixed_cols = [
        name for prefix in prefixes for name in df.columns if name.startswith(prefix)
    ]
    return select_existing(df, list(dict.fromkeys([*base_cols, *prefixed_cols])))


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, since other operators treat only null as missing."""
    missing_values = {DoubleType: float("nan"), FloatType: float("nan"), StringType: ""}
    return df.withColumns(
        {
            field.name: F.nullif(
                named(field.name), F.lit(missing_values[type(field.dataType)])
            )
            for field in df.schema
            if type(field.dataType) in missing_values
        }
    )


def stack_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null values to ``(column_name, value)`` rows, so one scan covers all columns."""
    unpivoted_df = df.unpivot(list(id_cols), list(columns), "column_name", "value")
    return unpivoted_df.filter(F.col("value").isNotNull())


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of ``build_aggs(name)`` aggregates per column, even if ``df`` is empty."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                agg_expr.alias(agg_name)
                for agg_name, agg_expr in build_aggs(name).items()
            ),
        )
        for name in columns
    ]
    return df.agg(F.array(*summaries).alias("rows")).select(F.inline("rows"))


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimizer from inlining it at each downstream use."""
    return df.withColumn(name, F.explode(F.array(value)))
