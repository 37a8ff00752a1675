"""Jobs that compare runs by their per-epoch metrics, deduplicated to the latest log entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators.columns import stack_columns
from featurelab.operators.comparison import accuracy_matrix, best_gain, mean_accuracy
from featurelab.operators.quantiles import group_medians
from featurelab.operators.run_logs import epoch_curves, final_accuracies
from featurelab.operators.versions import keep_latest
from featurelab.runtime.storage import checkpoint
from featurelab.sources.tables import read_table

FRAMEWORKS = ("fw_a", "fw_b")
IMAGE_FAMILIES = ("dense", "conv")


def _build_learning_curves(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Reduce the history to one row per run and epoch before joining the run metadata."""
    curves = epoch_curves(read_table(spark, data_dir, "epoch_history"))
    return curves.join(read_table(spark, data_dir, "training_runs"), "run_id", how)


def _read_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    accuracies = final_accuracies(read_table(spark, data_dir, "epoch_history"))
    return accuracies.join(read_table(spark, data_dir, "training_runs"), "run_id")


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation loss and accuracy for each run and epoch."""
    metric_columns = ["train_loss", "train_accuracy", "val_loss", "val_accuracy"]
    curves = _build_learning_curves(spark, data_dir, "left")
    return curves.select(
        "run_id", "epoch", "model_family", "framework", *metric_columns
    )


def convergence_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare convergence speed and overfitting by model family across all studies."""
    mean_train_accuracy = F.avg("train_accuracy")
    mean_val_accuracy = F.avg("val_accuracy")
    return (
        _build_learning_curves(spark, data_dir, "inner")
        .dropna(subset=["train_accuracy", "val_accuracy"])
        .groupBy("model_family", "framework", "epoch")
        .agg(
            F.count("*").alias("run_count"),
            mean_train_accuracy.alias("mean_train_accuracy"),
            mean_val_accuracy.alias("mean_val_accuracy"),
            (mean_train_accuracy - mean_val_accuracy).alias("overfit_gap"),
            F.max("val_accuracy").alias("best_val_accuracy"),
        )
    )


def final_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's final validation accuracy by model family and framework.

    If a study has multiple runs for a combination, the most recently started run is used.
    """
    dedup_keys = ["study_id", "model_family", "framework"]
    latest_runs = keep_latest(
        _read_finished_runs(spark, data_dir), dedup_keys, ["started_at", "run_id"]
    )
    return accuracy_matrix(
        latest_runs, ["study_id", "model_family"], "framework", FRAMEWORKS
    )


def best_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each study's best dense and best convolutional accuracy, and their difference."""
    return best_gain(
        _read_finished_runs(spark, data_dir), ["study_id"], *IMAGE_FAMILIES
    )


def framework_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frameworks within each study by the mean final accuracy of their image models."""
    runs = _read_finished_runs(spark, data_dir).filter(
        F.col("model_family").isin(*IMAGE_FAMILIES)
    )
    return mean_accuracy(runs, ["study_id", "framework"])


def training_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model families and frameworks by their median training time per run and per epoch.

    Run duration is measured from the start time to the latest log entry, including restarts.
    Time per epoch is that duration divided by the highest logged epoch. Entries logged before
    the start time or with an epoch below 1 are excluded.
    """
    group_keys = ["model_family", "framework"]
    entries = read_table(spark, data_dir, "epoch_history").filter(F.col("epoch") >= 1)
    run_seconds = (
        F.unix_micros(F.max("logged_at")) - F.unix_micros("started_at")
    ) / 1e6
    durations = (
        entries.groupBy("run_id", "epoch")
        .agg(F.max("logged_at").alias("logged_at"))
        .join(read_table(spark, data_dir, "training_runs"), "run_id")
        .filter(F.col("logged_at") >= F.col("started_at"))
        .groupBy("run_id", "started_at", *group_keys)
        .agg(
            run_seconds.alias("per_run"),
            (run_seconds / F.max("epoch")).alias("per_epoch"),
        )
    )
    metric_columns = ["per_run", "per_epoch"]
    durations = checkpoint(durations.select(*group_keys, *metric_columns))
    medians = group_medians(
        stack_columns(durations, metric_columns, group_keys),
        "value",
        [*group_keys, "column_name"],
    )
    dense_epoch_seconds = F.when(F.col("model_family") == "dense", F.col("per_epoch"))
    dense_baseline = F.max(dense_epoch_seconds).over(Window.partitionBy("framework"))
    return (
        medians.groupBy(*group_keys)
        .pivot("column_name", metric_columns)
        .agg(F.max("median"))
        .join(durations.groupBy(*group_keys).count(), group_keys)
        .select(
            *group_keys,
            F.col("count").alias("run_count"),
            F.col("per_run").alias("median_run_seconds"),
            F.col("per_epoch").alias("median_epoch_seconds"),
            F.try_divide("per_epoch", dense_baseline).alias("ratio_to_dense"),
        )
    )
