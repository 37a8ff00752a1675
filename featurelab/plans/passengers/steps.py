"""Jobs that run a single preprocessing step in isolation so its output can be inspected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.features import map_encode
from featurelab.operators.encoding import LabelEncoder, OneHotEncoder
from featurelab.operators.imputation import GroupMedianImputer, ModeImputer
from featurelab.operators.scaling import Standardizer
from featurelab.plans.passengers.preparation import (
    AGE_GROUP_COLUMNS,
    CATEGORICAL_COLUMNS,
    KEY,
    SCALED_COLUMNS,
    SEX_CODES,
    UNKNOWN,
    family_size,
    raw_title,
    read_passengers,
    with_derived_features,
)
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.output import OutputFolder

QUANTILE_RELATIVE_ERROR = 0.001


def fill_age_and_port(passengers: DataFrame) -> DataFrame:
    """Impute ages with the group median and ports with the mode, both computed from the input."""
    age_imputer, port_imputer = run_in_parallel(
        passengers.sparkSession,
        lambda: GroupMedianImputer.fit(passengers, "age", AGE_GROUP_COLUMNS),
        lambda: ModeImputer.fit(passengers, "embarked"),
    )
    return port_imputer.transform(age_imputer.transform(passengers))


def _with_original_values(passengers: DataFrame, *columns: str) -> DataFrame:
    return passengers.withColumn("before", F.struct(*columns))


def _was_filled(column: str) -> Column:
    is_imputed = F.col("before")[column].isNull() & F.col(column).isNotNull()
    return is_imputed.alias(f"{column}_filled")


def impute_age_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and ports, and flag the imputed values."""
    imputed = fill_age_and_port(
        _with_original_values(read_passengers(spark, data_dir), "age", "embarked")
    )
    return imputed.select(
        KEY, "age", "embarked", _was_filled("age"), _was_filled("embarked")
    )


def impute_fare_approx_median(
    spark: SparkSession, data_dir: str, rank_error: float = QUANTILE_RELATIVE_ERROR
) -> DataFrame:
    """Impute missing fares with approximate group medians, which stay cheap at high cardinality."""
    passengers = _with_original_values(read_passengers(spark, data_dir), "fare")
    fare_imputer = GroupMedianImputer.fit(
        passengers, "fare", AGE_GROUP_COLUMNS, rank_error
    )
    return fare_imputer.transform(passengers).select(KEY, "fare", _was_filled("fare"))


def passenger_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the unscaled cabin, family and title features."""
    derived = with_derived_features(
        read_passengers(spark, data_dir), missing_deck=UNKNOWN
    )
    return derived.withColumn("raw_title", raw_title(UNKNOWN)).select(
        KEY, "has_cabin", "deck", "family_size", "is_alone", "raw_title", "title"
    )


def label_encode_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode sex and ticket in sort order, and also encode sex with the static mapping.

    The job writes ``sex_codes``, ``ticket_codes`` and the counts of ``unmapped_sex_values``.
    """
    output = OutputFolder.for_job(spark, output_dir, "label_encode_columns")
    passengers = read_passengers(spark, data_dir).select(
        KEY, "sex", "ticket", map_encode(F.col("sex"), SEX_CODES).alias("sex_mapped")
    )

    def fit_and_save_encoder(column: str) -> LabelEncoder:
        encoder = LabelEncoder.fit(passengers, column)
        output.table(f"{column}_codes", encoder.codes.table)
        return encoder

    unmapped_counts = (
        passengers.filter(F.col("sex_mapped").isNull()).groupBy("sex").count()
    )
    sex_encoder, ticket_encoder, _ = run_in_parallel(
        spark,
        lambda: fit_and_save_encoder("sex"),
        lambda: fit_and_save_encoder("ticket"),
        lambda: output.table("unmapped_sex_values", unmapped_counts),
    )
    encoded = sex_encoder.transform(
        ticket_encoder.transform(passengers, "ticket_code"), "sex_code"
    )
    return encoded.select(KEY, "sex_code", "ticket_code", "sex_mapped")


def one_hot_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode port, title and deck over their observed levels, and report indicator names."""
    output = OutputFolder.for_job(spark, output_dir, "one_hot_indicators")
    derived = with_derived_features(read_passengers(spark, data_dir))
    encoder = OneHotEncoder.fit(derived, CATEGORICAL_COLUMNS)
    output.report(
        "indicator_names",
        {column: encoder.names(column) for column in CATEGORICAL_COLUMNS},
    )
    return derived.select(
        KEY,
        *(encoder.flags(name).alias(f"{name}_flags") for name in CATEGORICAL_COLUMNS),
    )


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric columns to z-scores without imputing missing values."""
    passengers = read_passengers(spark, data_dir).withColumn(
        "family_size", family_size()
    )
    scaler = Standardizer.fit(passengers, SCALED_COLUMNS)
    return passengers.select(
        KEY, *(scaler.z_score(name).alias(f"{name}_z") for name in SCALED_COLUMNS)
    )


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fitted and scaled statistics to verify a mean of 0 and a standard deviation near 1."""
    passengers = read_passengers(spark, data_dir).withColumn(
        "family_size", family_size()
    )
    imputed = GroupMedianImputer.fit(passengers, "age", AGE_GROUP_COLUMNS).transform(
        passengers
    )
    scaler = Standardizer.fit(imputed, SCALED_COLUMNS)
    return scaler.check(scaler.transform(imputed))
