from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from featurelab.runtime.session import build_session
from tests import awkward_rows
from tests.support import add_parquet_file, physical_plan


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "featurelab-tests",
        # Use all cores and allow one retry per task.
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame the test writes, checkpoints or collects as Arrow."""
    plans = []

    def patch_action(cls, action):
        original_method = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            plans.append(physical_plan(getattr(self, "_df", self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    for action in ("parquet", "csv"):
        patch_action(DataFrameWriter, action)
    for action in ("checkpoint", "toArrow"):
        patch_action(type(spark.range(0)), action)
    return plans


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.01")


def _create_data_dir(data_dir: Path, tables: dict[str, list], weights_dir: str) -> str:
    for table, rows in tables.items():
        add_parquet_file(data_dir, table, rows[::2])
        add_parquet_file(data_dir, table, rows[1::2])
    weights = pq.read_table(f"{weights_dir}/network_weights.parquet")
    return add_parquet_file(data_dir, "network_weights", weights)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, tiny_data) -> str:
    return _create_data_dir(
        tmp_path_factory.mktemp("awkward"), awkward_rows.TABLES, tiny_data
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, tiny_data) -> str:
    tables = {table: [] for table in awkward_rows.TABLES}
    return _create_data_dir(tmp_path_factory.mktemp("empty"), tables, tiny_data)
