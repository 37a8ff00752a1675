"""Data profiling jobs for the passengers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.features import first_char
from featurelab.operators.levels import compute_modes, rank_levels
from featurelab.operators.ordering import head_rows, tail_rows
from featurelab.operators.profiling import (
    approximate_quartiles,
    describe,
    profile_imputation,
    histograms,
)
from featurelab.operators.quantiles import group_medians
from featurelab.plans.passengers.preparation import (
    AGE_GROUP_COLUMNS,
    KEY,
    raw_title,
    read_passengers,
)
from featurelab.plans.passengers.steps import QUANTILE_RELATIVE_ERROR, fill_age_and_port
from featurelab.sources.tables import read_table


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type and null count before and after imputing ages and ports."""
    passengers = read_passengers(spark, data_dir)
    return profile_imputation(
        passengers, fill_age_and_port(passengers).select("age", "embarked")
    )


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_columns = ["survived", "pclass", "age", "sibsp", "parch", "fare"]
    return describe(read_passengers(spark, data_dir), numeric_columns)


def passenger_quartiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = QUANTILE_RELATIVE_ERROR
) -> DataFrame:
    """Estimate the quartiles of the numeric columns in one pass, within the given rank error."""
    numeric_columns = ["age", "sibsp", "parch", "fare"]
    return approximate_quartiles(
        read_passengers(spark, data_dir), numeric_columns, rank_error
    )


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute equal-width histograms of the finite age and fare values."""
    return histograms(read_table(spark, data_dir, "passengers"), ["age", "fare"], bins)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's distinct values, ranked by first appearance and sort order."""
    passengers = read_passengers(spark, data_dir).withColumns(
        {"title": raw_title(), "deck": first_char(F.col("cabin"))}
    )
    levels = rank_levels(
        passengers, ["sex", "embarked", "cabin", "title", "deck"], seen_by=KEY
    )
    return levels.drop("first_seen").withColumnRenamed("value", "level_value")


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's mode with both tie-breakers: first seen and smallest value."""
    string_columns = ["full_name", "sex", "ticket", "cabin", "embarked"]
    return compute_modes(read_passengers(spark, data_dir), string_columns, seen_by=KEY)


def age_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median age by class and sex, as used for age imputation."""
    passengers = read_passengers(spark, data_dir).dropna(subset=AGE_GROUP_COLUMNS)
    group_counts = passengers.groupBy(*AGE_GROUP_COLUMNS).agg(
        F.count("*").alias("row_count"), F.count("age").alias("known_ages")
    )
    medians = group_medians(passengers, "age", AGE_GROUP_COLUMNS).withColumnRenamed(
        "median", "median_age"
    )
    return group_counts.join(medians, list(AGE_GROUP_COLUMNS), "left")


def passenger_head_tail(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first and last raw passenger records in source order."""
    passengers = read_table(spark, data_dir, "passengers")
    head = head_rows(passengers, KEY, rows).withColumn("side", F.lit("head"))
    tail = tail_rows(passengers, KEY, rows).withColumn("side", F.lit("tail"))
    row_no = F.row_number().over(Window.partitionBy("side").orderBy(KEY))
    return head.unionByName(tail).select(
        "side", row_no.alias("row_no"), *passengers.columns
    )
