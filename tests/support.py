"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from featurelab.sources.tables import get_table_schema


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def add_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[Sequence] | pa.Table
) -> str:
    """Append one Parquet file to a table under ``data_dir`` and return ``data_dir``."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(get_table_schema(table_name))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_report(output_dir: Path, name: str):
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``sort_columns`` (default: the first column)."""
    return [
        tuple(row) for row in df.orderBy(*(sort_columns or df.columns[:1])).collect()
    ]


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output without capturing stdout, which is unsafe in job threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.name == "noise_level"
        or not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    actual_values, expected_values = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=tolerance, atol=tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
