"""Streaming jobs over training run logs. Late-arriving records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.metrics import loss_and_accuracy
from featurelab.operators.noise import CONDITION_COLUMNS
from featurelab.operators.run_logs import (
    ENTRY_VERSION_COLUMNS,
    evaluate_samples,
    normalize_entries,
    filter_valid_scores,
)
from featurelab.operators.splits import VAL
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table, stream_table
from featurelab.streaming.sinks import MergeSpec, UpsertTable, process_available_batches


def stream_epoch_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert accuracy and loss into ``metrics`` for each run, epoch, split and noise condition.

    Duplicates can arrive at any time, so there is no watermark: the state store keeps all score IDs.
    """
    output = OutputFolder.for_job(spark, output_dir, "stream_epoch_metrics")
    group_cols = ["run_id", "epoch", "split", *CONDITION_COLUMNS]
    scores = filter_valid_scores(
        stream_table(spark, data_dir, "sample_scores", files_per_batch)
    )
    metrics_df = loss_and_accuracy(
        evaluate_samples(scores, group_cols, with_loss=True), group_cols
    )
    merge_spec = MergeSpec(group_cols, version=["samples"])
    metrics = UpsertTable(output, "metrics", metrics_df.schema, merge_spec)
    process_available_batches(metrics_df, output, metrics.upsert, mode="update")
    return metrics.read()


def stream_run_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest entry for each run's highest validation epoch into ``standings``."""
    output = OutputFolder.for_job(spark, output_dir, "stream_run_standings")
    history = stream_table(spark, data_dir, "epoch_history", files_per_batch)
    entries = normalize_entries(history.filter(F.col("split") == VAL)).drop("split")
    merge_spec = MergeSpec(["run_id"], version=["epoch", *ENTRY_VERSION_COLUMNS])
    standings = UpsertTable(output, "standings", entries.schema, merge_spec)
    process_available_batches(entries, output, standings.upsert)
    return (
        standings.read()
        .join(read_table(spark, data_dir, "training_runs"), "run_id", "left")
        .select(
            "run_id",
            "study_id",
            "model_family",
            "framework",
            F.col("epoch").alias("last_epoch"),
            F.col("loss").alias("val_loss"),
            F.col("accuracy").alias("val_accuracy"),
        )
    )
