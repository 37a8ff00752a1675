"""Round-trip-safe UTF-8 CSV with headers: quotes are doubled and whitespace is preserved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from featurelab.functions.csv_fields import missing_marker_to_null, parse_value
from featurelab.operators.columns import missing_to_null, named
from featurelab.runtime.bounded import collect_bounded

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
INFERRED_TYPES = {"integer": LongType(), "float": DoubleType(), "text": StringType()}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory. Nulls, NaNs and empty strings become empty fields."""
    missing_to_null(df).write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Only empty fields are null; ``NA`` is a literal string."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, lineSep="\n", multiLine=True)
        .csv(path)
    )


def read_csv_text(
    spark: SparkSession, path: str, *, multi_line: bool = False
) -> DataFrame:
    """Read source CSV files as string columns, converting missing-value markers to null.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    raw_df = spark.read.options(
        **_CSV_OPTIONS, **strict_options, multiLine=multi_line
    ).csv(path)
    return raw_df.withColumns(
        {name: missing_marker_to_null(named(name)) for name in raw_df.columns}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read source CSV files using ``schema``, or infer the types from a full scan if omitted."""
    raw_df = read_csv_text(spark, path, multi_line=multi_line)
    if schema is not None:
        return parse_columns(raw_df, {field.name: field.dataType for field in schema})
    values_df = raw_df.unpivot(
        [], [named(name) for name in raw_df.columns], "column_name", "value"
    )
    type_rows = collect_bounded(
        infer_types(values_df, ["column_name"]), len(raw_df.columns), "columns"
    )
    types = dict.fromkeys(raw_df.columns, StringType())
    types.update(
        {row["column_name"]: INFERRED_TYPES[row["inferred_type"]] for row in type_rows}
    )
    return parse_columns(raw_df, types)


def parse_columns(df: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Select and cast the string columns in ``types``. An unparseable value fails the job."""
    columns = []
    for name, data_type in types.items():
        message = F.format_string(
            "column %s holds '%s', which is not of type %s",
            F.lit(name),
            named(name),
            F.lit(data_type.simpleString()),
        )
        parse_error = F.when(named(name).isNotNull(), F.raise_error(message))
        columns.append(
            F.coalesce(parse_value(named(name), data_type), parse_error).alias(name)
        )
    return df.select(*columns)


def infer_types(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``records``, ``missing`` and ``inferred_type`` for each group's ``value`` strings.

    The type is ``integer`` if all values are non-null 64-bit integers, ``float`` if all non-null
    values are finite decimals, and ``text`` otherwise.
    """
    value = F.col("value")
    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("records"),
        F.count_if(value.isNull()).alias("missing"),
        F.count(parse_value(value, LongType())).alias("integers"),
        F.count(parse_value(value, DoubleType())).alias("decimals"),
    )
    inferred_type = (
        F.when(F.col("integers") == F.col("records"), "integer")
        .when(F.col("decimals") + F.col("missing") == F.col("records"), "float")
        .otherwise("text")
    )
    return counts_df.select(
        *group_cols, "records", "missing", inferred_type.alias("inferred_type")
    )
