"""Utilities for small files and intermediate results on the cluster's shared file system."""

from __future__ import annotations

import json
import statistics
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FILE_SAMPLE_SIZE = 16


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved = (_get_fs_and_path(spark, path) for path in (path_a, path_b))
    qualified = (
        fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in resolved
    )
    shorter, longer = sorted(qualified, key=len)
    return longer.startswith(shorter)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def estimate_input_size(df: DataFrame) -> tuple[int, float]:
    """Return the input file count and total bytes, estimating the size from the first few files."""
    files = df._jdf.inputFiles()
    sizes = []
    for i in range(min(len(files), _FILE_SAMPLE_SIZE)):
        fs, hadoop_path = _get_fs_and_path(df.sparkSession, unquote(files[i]))
        sizes.append(fs.getFileStatus(hadoop_path).getLen())
    return len(files), len(files) * statistics.fmean(sizes or [0])


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, ensure_ascii=False, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="featurelab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/featurelab/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so reads get column pruning and size statistics."""
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique path starting with ``prefix`` and delete it recursively on exit."""
    temp_dir = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_as_parquet`` whose tables are deleted on exit."""
    with temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/featurelab/{purpose}"
    ) as temp_dir:
        yield lambda df: _write_and_read(df, f"{temp_dir}/{uuid.uuid4().hex}")
