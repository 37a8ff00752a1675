"""Helpers for small, size-checked data transfers between the Python driver and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _collect_arrow_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return table


def collect_bounded(
    df: DataFrame, max_rows: int, description: str
) -> list[dict[str, Any]]:
    """Collect ``df``, raising if it exceeds ``max_rows``. At most one extra row is transferred."""
    return _collect_arrow_bounded(df, max_rows, description).to_pylist()


def materialize_locally(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Collect a small DataFrame and recreate it from local data to truncate its lineage."""
    return df.sparkSession.createDataFrame(
        _collect_arrow_bounded(df, max_rows, description), df.schema
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from Python rows, with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal as a single expression, regardless of its element count."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
