"""Profile any CSV with a header row, without a predefined schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from featurelab.operators.profiling import describe, profile_table
from featurelab.runtime.bounded import nested_literal
from featurelab.runtime.storage import materialize_as_parquet
from featurelab.sources.csv_files import INFERRED_TYPES, read_csv

__all__ = ["profile_csv"]


def profile_csv(
    spark: SparkSession, csv_path: str, multi_line: bool = False
) -> DataFrame:
    """Return the inferred type, missing value count and summary statistics of each CSV column.

    ``csv_path`` is a file or directory. The input is parsed twice: once to infer types from all
    records, and once to materialize a typed copy without the string values. Set ``multi_line`` if
    quoted fields contain line breaks; each file is then read by a single task.
    """
    df = read_csv(spark, csv_path, multi_line=multi_line)
    type_names = {data_type: name for name, data_type in INFERRED_TYPES.items()}
    column_metadata = [(field.name, type_names[field.dataType]) for field in df.schema]
    df = df.toDF(*(f"column_{index}" for index in range(len(column_metadata))))
    # For string columns, record only whether the value is null.
    numeric_exprs = {
        field.name: (
            F.when(F.col(field.name).isNotNull(), 0.0)
            if field.dataType == StringType()
            else F.col(field.name).cast("double")
        )
        for field in df.schema
    }
    numeric_df = materialize_as_parquet(df.withColumns(numeric_exprs), "csv_numbers")

    name_and_type = nested_literal(column_metadata, "array<array<string>>")[
        F.col("column_no") - 1
    ]
    summary = describe(numeric_df, numeric_df.columns)
    statistics = (
        F.when(name_and_type[1] != "text", F.col(name)).alias(name)
        for name in summary.columns[2:]
    )
    return (
        profile_table(numeric_df)
        .join(summary, "column_name")
        .select(
            "column_no",
            name_and_type[0].alias("column_name"),
            name_and_type[1].alias("inferred_type"),
            "row_count",
            "missing",
            *statistics,
        )
    )
