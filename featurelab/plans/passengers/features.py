"""End-to-end jobs that build passenger feature files and preprocessing reports.

The ``passenger_features_*`` jobs read from ``data_dir`` or from a CSV with a header row at
``csv_path``. Set ``multi_line`` if quoted fields contain line breaks; each file is then read by a
single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.features import equals_flag, map_encode
from featurelab.operators.columns import select_by_prefix
from featurelab.operators.encoding import indicator_prefix
from featurelab.operators.profiling import describe, profile_imputation, preview
from featurelab.operators.versions import keep_latest
from featurelab.plans.passengers.files import ingest_manifest_lines
from featurelab.plans.passengers.preparation import (
    BASE_FEATURES,
    CATEGORICAL_COLUMNS,
    FIXED_INDICATORS,
    FIXED_LEVELS,
    KEY,
    OPEN_CONFIG,
    SEX_CODES,
    PassengerPreprocessor,
    select_fixed_features,
    read_passengers,
)
from featurelab.runtime.bounded import nested_literal
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import materialize_as_parquet
from featurelab.sources.output import OutputFolder
from featurelab.sources.passenger_csv import (
    RECORD_VERSION_COLUMNS,
    get_accepted_records,
    read_passenger_csv,
)
from featurelab.sources.tables import read_table, get_table_schema


def passenger_features_fixed(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Build a fixed set of 25 features so that the model input schema is the same on every run.

    Reads a data directory or a CSV with a header row. Writes ``features`` as CSV (omitting
    indicators for unobserved levels), ``sex_codes``, and missing value and feature reports.
    """
    output = OutputFolder.for_job(
        spark, output_dir, "passenger_features_fixed", csv_path
    )
    passengers = _read_input(spark, data_dir, csv_path, multi_line)
    preprocessor = PassengerPreprocessor.fit(passengers)
    prepared_df = _materialize_prepared(preprocessor, passengers)
    features = select_fixed_features(prepared_df)
    run_in_parallel(
        spark,
        lambda: _export_fixed_features(output, preprocessor, features),
        lambda: _report_missing(output, passengers, prepared_df),
        lambda: output.table("sex_codes", preprocessor.sexes.codes.table),
        lambda: output.report("feature_summary", describe(features, BASE_FEATURES)),
        lambda: output.report("preview", preview(features, KEY)),
    )
    return features


def passenger_features_open(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Build features with a one-hot indicator for every observed port, title and deck.

    Reads a data directory or a CSV with a header row. Rows with an unmapped ``sex`` value go to
    ``quarantine``. The ``features`` CSV has one named column per indicator. The returned DataFrame
    stores indicator values and active indicator names in arrays to keep its schema stable.
    """
    output = OutputFolder.for_job(
        spark, output_dir, "passenger_features_open", csv_path
    )
    input_df = _read_input(spark, data_dir, csv_path, multi_line)
    passengers = input_df.filter(_has_sex_code())
    rejected = F.col("rejected")
    preprocessor = PassengerPreprocessor.fit(passengers, OPEN_CONFIG)
    flagged_df = input_df.withColumn(
        "rejected", F.when(~_has_sex_code(), F.struct("*"))
    )
    materialized_df = _materialize_prepared(preprocessor, flagged_df, "rejected")
    prepared_df = materialized_df.filter(rejected.isNull())

    prefixes = [indicator_prefix(column) for column in CATEGORICAL_COLUMNS]
    base_columns = [KEY, *BASE_FEATURES]
    wide_df = select_by_prefix(
        preprocessor.indicators.transform(prepared_df), base_columns, prefixes
    )
    run_in_parallel(
        spark,
        lambda: output.csv("features", wide_df),
        lambda: output.table(
            "quarantine",
            materialized_df.filter(rejected.isNotNull()).select("rejected.*"),
        ),
        lambda: _report_missing(output, passengers, prepared_df),
        lambda: output.report("scaling", preprocessor.scaler.check(prepared_df)),
        lambda: output.report("preview", preview(wide_df, KEY)),
    )
    active_indicators = F.array(
        *(
            F.concat(F.lit(prefix), name)
            for prefix, name in zip(prefixes, CATEGORICAL_COLUMNS)
        )
    )
    return prepared_df.select(
        *base_columns,
        F.concat(*map(preprocessor.indicators.flags, CATEGORICAL_COLUMNS)).alias(
            "indicators"
        ),
        F.array_compact(active_indicators).alias("active_indicators"),
    )


def manifest_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw manifest lines and build the fixed features from each passenger's latest record.

    Rejected lines are quarantined. The result is read back from the ``features`` CSV, and
    indicators omitted from the file are filled with zeros.
    """
    output = OutputFolder.for_job(spark, output_dir, "manifest_to_features")
    parsed_df = ingest_manifest_lines(
        output, read_table(spark, data_dir, "manifest_lines")
    )
    latest_df = keep_latest(
        get_accepted_records(parsed_df), [KEY], RECORD_VERSION_COLUMNS
    )
    passengers = output.table("passengers", latest_df)
    preprocessor = PassengerPreprocessor.fit(passengers)
    exported_df = _export_fixed_features(
        output, preprocessor, select_fixed_features(preprocessor.transform(passengers))
    )
    indicators = (
        F.col(name) if name in exported_df.columns else F.lit(0).alias(name)
        for name in FIXED_INDICATORS
    )
    return exported_df.select(KEY, *BASE_FEATURES, *indicators)


def finished_features_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, columns and first and last five rows of the fixed and open features."""
    passengers = read_passengers(spark, data_dir)

    def preview_fixed() -> DataFrame:
        preprocessor = PassengerPreprocessor.fit(passengers)
        levels = {
            column: [
                level for level in observed_levels if level in FIXED_LEVELS[column]
            ]
            for column, observed_levels in preprocessor.indicators.levels.items()
        }
        return _preview_variant("fixed", passengers, preprocessor, levels)

    def preview_open() -> DataFrame:
        valid_df = passengers.filter(_has_sex_code())
        preprocessor = PassengerPreprocessor.fit(valid_df, OPEN_CONFIG)
        return _preview_variant(
            "open", valid_df, preprocessor, preprocessor.indicators.levels
        )

    fixed_df, open_df = run_in_parallel(spark, preview_fixed, preview_open)
    return fixed_df.union(open_df)


def _preview_variant(
    variant: str,
    passengers: DataFrame,
    preprocessor: PassengerPreprocessor,
    levels: Mapping[str, list[str]],
) -> DataFrame:
    """Preview one feature variant, transforming only the ten preview rows."""
    columns = {name: F.col(name) for name in BASE_FEATURES} | {
        indicator_prefix(column) + level: equals_flag(F.col(column), level)
        for column in CATEGORICAL_COLUMNS
        for level in levels[column]
    }
    return preprocessor.transform(preview(passengers, KEY)).select(
        F.lit(variant).alias("variant"),
        "side",
        "row_no",
        KEY,
        F.lit(passengers.count()).cast("bigint").alias("row_count"),
        nested_literal(list(columns), "array<string>").alias("column_names"),
        F.array(*(value.cast("double") for value in columns.values())).alias(
            "column_values"
        ),
    )


def _has_sex_code() -> Column:
    return map_encode(F.col("sex"), SEX_CODES).isNotNull()


def _read_input(
    spark: SparkSession, data_dir: str | None, csv_path: str | None, multi_line: bool
) -> DataFrame:
    """Read passengers, converting CSV input to Parquet once so later scans can prune columns."""
    if (data_dir is None) == (csv_path is None):
        raise ValueError("give either a data folder or a passenger CSV")
    if csv_path is None:
        return read_passengers(spark, data_dir)
    required_columns = [
        name for name in get_table_schema("passengers").names if name != "ticket"
    ]
    return materialize_as_parquet(
        read_passenger_csv(spark, csv_path, required_columns, multi_line=multi_line),
        "passengers",
    )


def _materialize_prepared(
    preprocessor: PassengerPreprocessor, passengers: DataFrame, *keep: str
) -> DataFrame:
    """Materialize a narrow table of preprocessed values for reuse by the export and all reports."""
    prepared_df = preprocessor.transform(passengers).select(
        KEY, *BASE_FEATURES, *CATEGORICAL_COLUMNS, *keep
    )
    return materialize_as_parquet(prepared_df, "prepared_passengers")


def _export_fixed_features(
    output: OutputFolder, preprocessor: PassengerPreprocessor, features: DataFrame
) -> DataFrame:
    unobserved_indicators = [
        name
        for name, (column, level) in FIXED_INDICATORS.items()
        if level not in preprocessor.indicators.levels[column]
    ]
    return output.csv("features", features.drop(*unobserved_indicators))


def _report_missing(
    output: OutputFolder, passengers: DataFrame, prepared_df: DataFrame
) -> None:
    output.report(
        "missing_values",
        profile_imputation(passengers, prepared_df.select("age", "embarked")),
    )
