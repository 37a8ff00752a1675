"""Streaming jobs that ingest manifest lines. Rejected lines are written to ``quarantine``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurelab.plans.passengers.preparation import (
    KEY,
    PassengerPreprocessor,
    read_passengers,
)
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.fitted_state import load_fitted, save_fitted
from featurelab.sources.output import OutputFolder
from featurelab.sources.passenger_csv import (
    RECORD_VERSION_COLUMNS,
    get_accepted_records,
    parse_manifest,
    get_rejected_lines,
)
from featurelab.sources.tables import read_table, stream_table
from featurelab.streaming.sinks import (
    AppendTable,
    MergeSpec,
    UpsertTable,
    cached,
    process_available_batches,
    has_started,
)

_FEATURES_SCHEMA = (
    "line_id bigint, passenger_id bigint, age_z double, fare_z double, embarked string, "
    "sex_encoded int, title string, is_alone int"
)


def _stream_parsed_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    lines = stream_table(
        spark, data_dir, "manifest_lines", files_per_batch, spread_by="line_id"
    )
    return parse_manifest(lines)


def _process_accepted_records(
    lines: DataFrame,
    output: OutputFolder,
    batch_handler: Callable[[DataFrame, int], None],
) -> None:
    """Pass each micro-batch's accepted records to ``batch_handler`` and quarantine the rest."""
    quarantine = AppendTable(output, "quarantine", get_rejected_lines(lines).schema)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_in_parallel(
                output.spark,
                lambda: quarantine.append(get_rejected_lines(batch_df), batch_id),
                lambda: batch_handler(get_accepted_records(batch_df), batch_id),
            )

    process_available_batches(lines, output, route_batch)


def stream_manifest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming records into a copy of the passenger table.

    The most recently exported record replaces the entire row, regardless of arrival order.
    """
    output = OutputFolder.for_job(spark, output_dir, "stream_manifest_upsert")
    lines = _stream_parsed_lines(spark, data_dir, files_per_batch)
    schema = get_accepted_records(lines).schema
    passengers = UpsertTable(
        output, "passengers", schema, MergeSpec([KEY], RECORD_VERSION_COLUMNS)
    )
    passengers.start_from(read_table(spark, data_dir, "passengers").to(schema))
    _process_accepted_records(lines, output, passengers.upsert)
    return (
        passengers.read()
        .drop("exported_at")
        .withColumnRenamed("line_id", "source_line_id")
    )


def stream_passenger_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append features for incoming records using a preprocessor fitted once on the passenger table.

    Later calls load the fitted state from ``preparation``, even if the passenger table has changed.
    """
    output = OutputFolder.for_job(spark, output_dir, "stream_passenger_features")
    if has_started(output):
        preprocessor = load_fitted(
            spark, output.path("preparation"), PassengerPreprocessor
        )
    else:
        preprocessor = PassengerPreprocessor.fit(read_passengers(spark, data_dir))
        save_fitted(spark, output.path("preparation"), preprocessor)
    features = AppendTable(output, "features", StructType.fromDDL(_FEATURES_SCHEMA))

    def append_features(batch_df: DataFrame, batch_id: int) -> None:
        z_score_names = {"age": "age_z", "fare": "fare_z"}
        features_df = preprocessor.transform(batch_df).withColumnsRenamed(z_score_names)
        features.append(features_df.select(*features.schema.names), batch_id)

    lines = _stream_parsed_lines(spark, data_dir, files_per_batch)
    _process_accepted_records(lines, output, append_features)
    return features.read()
