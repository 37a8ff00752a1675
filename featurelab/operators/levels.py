"""Counts, ranks and modes of categorical levels (distinct values). Nulls are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.operators.columns import stack_columns
from featurelab.operators.ordering import Ordering
from featurelab.runtime.bounded import create_local_df
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import checkpoint


def count_levels(
    df: DataFrame,
    columns: Sequence[str],
    seen_by: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and ``value``.

    If ``seen_by`` is given, add its minimum as ``first_seen``. If ``weight`` is given, sum that
    column instead of counting rows.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    first_seen = [F.min(seen_by).alias("first_seen")] if seen_by else []
    return (
        stack_columns(df, columns, [name for name in (seen_by, weight) if name])
        .groupBy("column_name", "value")
        .agg(row_count.alias("row_count"), *first_seen)
    )


def rank_levels(df: DataFrame, columns: Sequence[str], seen_by: str) -> DataFrame:
    """Return ``count_levels`` output with 0-based ``seen_rank`` and ``sorted_rank`` per column."""
    levels = checkpoint(count_levels(df, columns, seen_by))
    first_seen_order, value_order = run_in_parallel(
        df.sparkSession,
        lambda: Ordering(levels, ["first_seen"], by=["column_name"]),
        lambda: Ordering(levels, ["value"], by=["column_name"]),
    )
    for ordering, rank_col in (
        (first_seen_order, "seen_rank"),
        (value_order, "sorted_rank"),
    ):
        levels = (
            ordering.number(levels)
            .withColumnRenamed("row_index", rank_col)
            .drop("group_size")
        )
    return levels


def compute_modes(df: DataFrame, columns: Sequence[str], seen_by: str) -> DataFrame:
    """Return each column's top frequency, number of modes, first-seen mode and smallest mode."""
    frequencies_df = (
        count_levels(df, columns, seen_by)
        .groupBy("column_name", F.col("row_count").alias("top_count"))
        .agg(
            F.count("*").alias("tied_values"),
            F.min_by("value", "first_seen").alias("mode_first_seen"),
            F.min("value").alias("mode_smallest"),
        )
    )
    defaults_df = create_local_df(
        df.sparkSession,
        [(name, 0, 0) for name in columns],
        "column_name string, top_count bigint, tied_values bigint",
    )
    return (
        frequencies_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(F.max_by(F.struct(*frequencies_df.columns[1:]), "top_count").alias("top"))
        .select("column_name", "top.*")
    )
