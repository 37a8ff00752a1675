"""Parse passenger records from CSV files with headers or from a table of raw manifest lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featurelab.functions.csv_fields import (
    missing_marker_to_null,
    parse_value,
    split_record,
    unquote,
)
from featurelab.operators.columns import require_columns, with_computed_once
from featurelab.sources.csv_files import infer_types, parse_columns, read_csv_text
from featurelab.sources.tables import get_table_schema

OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"

# Ordering columns that determine the latest record for each passenger.
RECORD_VERSION_COLUMNS = ("exported_at", "line_id")

# Maps lowercased source headers to table column names where they differ.
_HEADER_ALIASES = {"passengerid": "passenger_id", "name": "full_name"}


def read_passenger_csv(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a passenger CSV into typed columns, ignoring header order and case."""
    raw_df = read_csv_text(spark, path, multi_line=multi_line)
    raw_df = raw_df.toDF(
        *(_HEADER_ALIASES.get(name.lower(), name.lower()) for name in raw_df.columns)
    )
    require_columns(raw_df, required_cols, path)
    fields = [
        field
        for field in get_table_schema("passengers")
        if field.name in raw_df.columns
    ]
    return parse_columns(raw_df, {field.name: field.dataType for field in fields})


def _with_fields(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add a ``fields`` array that is null for malformed CSV."""
    records = lines.filter((F.col("line_no") != 1) & (F.col("raw_line") != ""))
    raw_fields = split_record(F.col("raw_line"), len(get_table_schema("passengers")))
    cleaned_fields = F.transform(
        raw_fields, lambda field: missing_marker_to_null(unquote(field))
    )
    return with_computed_once(records, "fields", cleaned_fields)


def parse_manifest(lines: DataFrame) -> DataFrame:
    """Parse lines into typed passenger fields and a ``status``, skipping headers and empty lines.

    The status is ``bad_shape`` for invalid quoting or a wrong field count, ``bad_value`` for a
    missing ID or a malformed number, and ``ok`` otherwise. For rejected lines, the fields are null
    and ``reason`` describes the first validation error.
    """
    schema = get_table_schema("passengers")
    fields = F.col("fields")
    record = F.col("record")
    parsed_cols = []
    errors = [
        F.when(fields.isNull(), f"broken quoting, or not {len(schema)} fields"),
        F.when(fields[0].isNull(), f"{schema[0].name} is missing"),
    ]
    for i, field in enumerate(schema):
        parsed_cols.append(parse_value(fields[i], field.dataType).alias(field.name))
        if isinstance(field.dataType, NumericType):
            is_malformed = record[field.name].isNull() & fields[i].isNotNull()
            error_message = (
                f"{field.name} is not of type {field.dataType.simpleString()}"
            )
            errors.append(F.when(is_malformed, error_message))
    is_ok = F.col("reason").isNull()
    status = F.when(is_ok, OK).when(fields.isNull(), BAD_SHAPE).otherwise(BAD_VALUE)
    return (
        _with_fields(lines)
        .transform(with_computed_once, "record", F.struct(*parsed_cols))
        .transform(with_computed_once, "reason", F.coalesce(*errors))
        .withColumns({"status": status, "record": F.when(is_ok, record)})
        .select(*lines.columns, "status", "reason", "record.*")
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the passenger records with status ``ok``, including their version columns."""
    accepted_df = parsed_df.filter(F.col("status") == OK)
    return accepted_df.select(
        *get_table_schema("passengers").names, *RECORD_VERSION_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location and rejection reason."""
    rejected_df = parsed_df.filter(F.col("status") != OK)
    return rejected_df.select(
        "line_id", "file_name", "line_no", "raw_line", "status", "reason"
    )


def infer_manifest_types(lines: DataFrame) -> DataFrame:
    """Run ``csv_files.infer_types`` on well-formed records, per file and 1-based ``field_no``."""
    values_df = _with_fields(lines).select(
        "file_name", F.posexplode("fields").alias("place", "value")
    )
    return infer_types(
        values_df.withColumn("field_no", F.col("place") + 1), ["file_name", "field_no"]
    )
