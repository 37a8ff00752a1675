"""Jobs that evaluate runs from their logged raw class scores. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.scores import all_finite, predict_class, softmax
from featurelab.operators.columns import with_computed_once
from featurelab.operators.metrics import (
    accuracy_and_f1,
    batched_loss_and_accuracy,
    confusion_counts,
    build_classification_report,
)
from featurelab.operators.noise import (
    CLEAN,
    COMPARISON_LEVEL,
    CONDITION_COLUMNS,
    NOISE_TYPES,
)
from featurelab.operators.robustness import noise_curves, summarize_noise_impact
from featurelab.operators.run_logs import (
    evaluate_samples,
    is_valid_score,
    filter_valid_scores,
)
from featurelab.operators.splits import TEST
from featurelab.runtime.storage import checkpoint
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table

_RUN_CONDITION = ["run_id", *CONDITION_COLUMNS]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_scores")


def _compute_test_confusion(scores: DataFrame, group_keys: list[str]) -> DataFrame:
    test_scores = filter_valid_scores(scores.filter(F.col("split") == TEST))
    return confusion_counts(evaluate_samples(test_scores, group_keys), group_keys)


def _is_noisy() -> Column:
    return F.col("noise_type").isin(*NOISE_TYPES)


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged scores to probabilities and a predicted class; invalid scores yield nulls."""
    scores = F.col("scores")
    probabilities = F.when(F.col("is_logit"), softmax(scores)).otherwise(scores)
    return (
        _read_scores(spark, data_dir)
        .select(
            "score_id", "is_logit", F.when(all_finite(scores), scores).alias("scores")
        )
        .dropDuplicates(["score_id"])
        .select(
            "score_id",
            predict_class(scores).alias("prediction"),
            probabilities.alias("probabilities"),
        )
        .withColumn("confidence", F.get(F.col("probabilities"), F.col("prediction")))
    )


def epoch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy and cross-entropy per run, epoch and split on noise-free samples.

    The same pass counts and reports rows with invalid scores or labels across all noise conditions.
    """
    output = OutputFolder.for_job(spark, output_dir, "epoch_metrics")
    scores = with_computed_once(
        _read_scores(spark, data_dir), "usable", is_valid_score()
    )
    clean_or_invalid = scores.filter((F.col("noise_type") == CLEAN) | ~F.col("usable"))
    group_keys = ["run_id", "epoch", "split", "usable"]
    evaluated = evaluate_samples(
        clean_or_invalid, [*group_keys, "batch_no"], with_loss=True
    )
    metrics = checkpoint(batched_loss_and_accuracy(evaluated, group_keys, "batch_no"))
    (invalid_count,) = (
        metrics.filter(~F.col("usable")).agg(F.zeroifnull(F.sum("samples"))).first()
    )
    output.report("unusable_rows", invalid_count)
    return metrics.filter("usable").drop("usable")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per class and overall, for every run and test condition."""
    confusion = _compute_test_confusion(_read_scores(spark, data_dir), _RUN_CONDITION)
    return build_classification_report(confusion, _RUN_CONDITION)


def logged_noise_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test accuracy and F1 by noise level, pivoted on noise type."""
    confusion = _compute_test_confusion(
        _read_scores(spark, data_dir).filter(_is_noisy()), _RUN_CONDITION
    )
    return noise_curves(accuracy_and_f1(confusion, _RUN_CONDITION), ["run_id"])


def noise_drop_verdict(
    spark: SparkSession, data_dir: str, level: float = COMPARISON_LEVEL
) -> DataFrame:
    """Compute each run's relative accuracy drop per noise type and identify the most harmful type."""
    noise_filter = (F.col("noise_type") == CLEAN) | (
        _is_noisy() & (F.col("noise_level") == level)
    )
    group_keys = ["run_id", "noise_type"]
    confusion = _compute_test_confusion(
        _read_scores(spark, data_dir).filter(noise_filter), group_keys
    )
    return summarize_noise_impact(accuracy_and_f1(confusion, group_keys), ["run_id"])
