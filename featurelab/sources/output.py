"""Manage a job's output directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from featurelab.runtime.bounded import collect_bounded
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import (
    exists,
    move,
    new_scratch_path,
    paths_overlap,
    temporary_folder,
    write_json,
)
from featurelab.sources.csv_files import read_written_csv, write_csv

MAX_REPORT_ROWS = 10_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named job outputs. Overwriting one leaves all other contents untouched.

    Each output is staged and moved into place only when complete, so a failed write leaves the
    previous version intact. Replaced versions are backed up under ``_replaced``.
    Output paths that overlap any of the job's ``inputs`` are rejected.
    """

    spark: SparkSession
    root: str
    inputs: Sequence[str] = ()

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        output_dir: str | None,
        job_name: str,
        *inputs: str | None,
    ) -> OutputFolder:
        """``output_dir`` if there is one, else a new folder under ``spark.checkpoint.dir``."""
        root = output_dir or new_scratch_path(spark, job_name)
        log.info("%s writes to %s", job_name, root)
        return cls(spark, root, [path for path in inputs if path])

    def path(self, name: str) -> str:
        path = f"{self.root}/{name}"
        for input_path in self.inputs:
            if paths_overlap(self.spark, path, input_path):
                raise ValueError(
                    f"the result {path} would overlap the input {input_path}"
                )
        return path

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back to avoid recomputation."""
        with self.replacing(name) as staging_dir:
            df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
        written_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return written_df.select(*df.columns) if partition_by else written_df

    def tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple Parquet tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.table, name, df) for name, df in tables.items())
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and read it back."""
        with self.replacing(name) as staging_dir:
            write_csv(df, staging_dir)
        return read_written_csv(self.spark, self.path(name), df.schema)

    def report(self, name: str, content: DataFrame | Any) -> None:
        """Save a small DataFrame or plain values as a JSON report and log it."""
        if isinstance(content, DataFrame):
            content = collect_bounded(
                content, MAX_REPORT_ROWS, f"rows for the report {name}"
            )
        write_json(self.spark, self.path(f"reports/{name}.json"), content)
        log.info("%s: %s", name, json.dumps(content, ensure_ascii=False))

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a staging path and commit it as the output ``name`` if the block succeeds."""
        target = self.path(name)
        with temporary_folder(self.spark, self.path("_draft")) as staging_dir:
            yield staging_dir
            if exists(self.spark, target):
                backup_name = (
                    f"_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}/{name}"
                )
                move(self.spark, target, self.path(backup_name))
            move(self.spark, staging_dir, target)
