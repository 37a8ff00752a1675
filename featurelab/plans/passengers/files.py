"""Jobs that ingest passenger records from CSV and export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.splits import with_split_indices
from featurelab.plans.passengers.preparation import KEY
from featurelab.sources.output import OutputFolder
from featurelab.sources.passenger_csv import (
    OK,
    infer_manifest_types,
    parse_manifest,
    get_rejected_lines,
)
from featurelab.sources.tables import read_table, get_table_schema, spread


def ingest_manifest_lines(output: OutputFolder, lines: DataFrame) -> DataFrame:
    """Parse manifest lines once, write them to ``records`` and return the written table.

    The ``records/status=ok`` partition contains the accepted, typed records. All other lines are
    written to ``quarantine`` with their file, line number, raw text, status and reason.
    """
    rejected_text = F.when(F.col("status") != OK, F.col("raw_line"))
    parsed_df = parse_manifest(spread(lines, "line_id")).withColumn(
        "raw_line", rejected_text
    )
    records = output.table("records", parsed_df, partition_by=["status"])
    output.table("quarantine", get_rejected_lines(records))
    return records


def manifest_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw manifest lines into typed passenger records and quarantine invalid lines."""
    output = OutputFolder.for_job(spark, output_dir, "manifest_csv_ingest")
    records = ingest_manifest_lines(
        output, read_table(spark, data_dir, "manifest_lines")
    )
    return records.select("line_id", "status", *get_table_schema("passengers").names)


def manifest_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from all of its lines to detect schema drift."""
    return infer_manifest_types(
        spread(read_table(spark, data_dir, "manifest_lines"), "line_id")
    )


def passenger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export passengers as CSV with a header row and return the data read back from the export."""
    output = OutputFolder.for_job(spark, output_dir, "passenger_csv_export")
    return output.csv("passengers", read_table(spark, data_dir, "passengers"))


def ordered_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split passengers in key order into 70% train, 15% val and 15% test, and write the splits."""
    output = OutputFolder.for_job(spark, output_dir, "ordered_split")
    indexed_df = with_split_indices(read_table(spark, data_dir, "passengers"), KEY)
    splits_df = output.table(
        "sets", indexed_df.drop("split_index"), partition_by=["split"]
    )
    return splits_df.select(KEY, "row_index", "split")
