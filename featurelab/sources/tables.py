"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurelab.operators.columns import require_columns
from featurelab.runtime.storage import estimate_input_size

SCHEMAS = {
    "passengers": (
        "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, "
        "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "manifest_lines": (
        "line_id bigint, file_name string, line_no int, raw_line string, exported_at timestamp"
    ),
    "sentences": "text_id bigint, text string, label int",
    "documents": "doc_id bigint, text string",
    "images": (
        "image_id bigint, split string, label int, height int, width int, channels int, "
        "pixels array<smallint>"
    ),
    "training_runs": (
        "run_id bigint, study_id bigint, model_family string, framework string, batch_size int, "
        "started_at timestamp"
    ),
    "epoch_history": (
        "entry_id bigint, run_id bigint, epoch int, split string, loss double, accuracy double, "
        "in_percent boolean, logged_at timestamp"
    ),
    "sample_scores": (
        "score_id bigint, run_id bigint, epoch int, split string, noise_type string, "
        "noise_level double, batch_no bigint, sample_no bigint, label int, scores array<float>, "
        "is_logit boolean, logged_at timestamp"
    ),
    "network_weights": (
        "network string, layer string, unit_no bigint, weights array<float>, bias float"
    ),
    "ngram_weights": "gram string, weight double",
}

# Typical size of a Parquet row group, the smallest file split that a task can read.
_ROW_GROUP_BYTES = 128 * 2**20
# Micro-batch size per core when processing a backlog.
BATCH_BYTES_PER_CORE = _ROW_GROUP_BYTES


def get_table_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def _read_with_declared_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Spark would read a missing column as all nulls, so the stored columns are validated first.
    """
    path = f"{data_dir}/{name}.parquet"
    require_columns(spark.read.parquet(path), get_table_schema(name).names, path)
    return _read_with_declared_schema(spark, data_dir, name)


def spread(df: DataFrame, key: str, source_df: DataFrame | None = None) -> DataFrame:
    """Repartition by a unique key so expensive per-row processing uses all cores.

    Shuffles only if the estimated number of input row groups is at most half the core count.
    Streams do not expose their input files, so pass the static table as ``source_df`` for sizing.
    """
    num_files, total_bytes = estimate_input_size(df if source_df is None else source_df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_groups = max(num_files, total_bytes / _ROW_GROUP_BYTES)
    return df.repartition(cores, key) if 0 < row_groups <= cores / 2 else df


def repartition_by_size(df: DataFrame, key: str, task_bytes: int) -> DataFrame:
    """Repartition to a multiple of the core count, with up to ``task_bytes`` of input per task.

    Use when processing costs far more than a shuffle. Single-task inputs fall back to ``spread``.
    """
    total_bytes = estimate_input_size(df)[1]
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(total_bytes / (cores * task_bytes))
    return (
        df.repartition(tasks_per_core * cores, key)
        if total_bytes > task_bytes
        else spread(df, key)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Stream a table's existing and new files, optionally repartitioning by key with ``spread``.

    Micro-batches are limited to ``files_per_batch`` files, or ``BATCH_BYTES_PER_CORE`` per core.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files last modified more than a week before the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a single-file path but accepts a glob that matches it.
    stream = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        spread(stream, spread_by, _read_with_declared_schema(spark, data_dir, name))
        if spread_by
        else stream
    )
