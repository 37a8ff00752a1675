"""Process training run logs: raw class scores and reported per-epoch metrics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.scores import (
    all_finite,
    cross_entropy_from_logits,
    predict_class,
    cross_entropy_from_probabilities,
)
from featurelab.operators.splits import TRAIN, VAL
from featurelab.operators.versions import keep_latest

# Sort columns that determine the latest entry for a run, epoch and split.
ENTRY_VERSION_COLUMNS = ("logged_at", "entry_id")


def is_valid_score() -> Column:
    """Check that a row's scores are all finite and its label is a valid index into them."""
    has_valid_label = F.get(F.col("scores"), F.col("label")).isNotNull()
    return has_valid_label & all_finite(F.col("scores"))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_valid_score())


def evaluate_samples(
    scores: DataFrame, passthrough_columns: Sequence[str], *, with_loss: bool = False
) -> DataFrame:
    """Return deduplicated samples with ``passthrough_columns``, ``label`` and ``prediction``.

    Score arrays are reduced to scalars before the deduplication shuffle. Prediction and loss are
    undefined for rows that fail ``is_valid_score``.
    """
    values, label = F.col("scores"), F.col("label")
    outputs = [predict_class(values).alias("prediction")]
    if with_loss:
        loss = F.when(F.col("is_logit"), cross_entropy_from_logits(values, label))
        outputs.append(
            loss.otherwise(cross_entropy_from_probabilities(values, label)).alias(
                "loss"
            )
        )
    evaluated = scores.select("score_id", *passthrough_columns, "label", *outputs)
    if not scores.isStreaming:
        # Deduplicating on all columns lets Spark use a hash aggregate instead of a sort.
        return evaluated.distinct()
    return evaluated.mapInArrow(_deduplicate_locally, evaluated.schema).dropDuplicates(
        ["score_id"]
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, as streaming ``dropDuplicates`` has no partial aggregation."""
    for batch in batches:
        _, first_indices = np.unique(batch["score_id"], return_index=True)
        yield batch.take(first_indices)


def normalize_entries(history: DataFrame) -> DataFrame:
    """Convert accuracy to a fraction and replace NaN loss and accuracy with null."""
    accuracy = F.col("accuracy") / F.when(F.col("in_percent"), 100).otherwise(1)
    metrics = {"loss": F.col("loss"), "accuracy": accuracy}
    return history.withColumns(
        {name: F.nanvl(value, F.lit(None)) for name, value in metrics.items()}
    ).drop("in_percent")


def epoch_curves(history: DataFrame) -> DataFrame:
    """Return one row per run and epoch with the latest train and val loss and accuracy."""
    entries = normalize_entries(history.filter(F.col("split").isin(TRAIN, VAL)))
    metrics = ("loss", "accuracy")

    def get_latest_entry(split: str) -> Column:
        version = F.when(F.col("split") == split, F.struct(*ENTRY_VERSION_COLUMNS))
        return F.max_by(F.struct(*metrics), version).alias(split)

    columns = (
        F.col(s)[metric].alias(f"{s}_{metric}")
        for s in (TRAIN, VAL)
        for metric in metrics
    )
    return (
        entries.groupBy("run_id", "epoch")
        .agg(get_latest_entry(TRAIN), get_latest_entry(VAL))
        .select("run_id", "epoch", *columns)
    )


def final_accuracies(history: DataFrame) -> DataFrame:
    """Return each run's ``final_accuracy``: its last (not best) non-null val accuracy by epoch."""
    entries = normalize_entries(history.filter(F.col("split") == VAL))
    accuracies = entries.select("run_id", "epoch", "accuracy", *ENTRY_VERSION_COLUMNS)
    return (
        keep_latest(accuracies, ["run_id", "epoch"], ENTRY_VERSION_COLUMNS)
        .filter(F.col("accuracy").isNotNull())
        .groupBy("run_id")
        .agg(F.max_by("accuracy", "epoch").alias("final_accuracy"))
    )
