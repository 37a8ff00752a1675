"""Classification metrics per ``by`` group. Accuracy is a fraction, and 0/0 is treated as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_METRIC_COLUMNS = ("precision_value", "recall_value", "f1")


def loss_and_accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``samples``, ``accuracy`` and mean ``loss`` for each group.

    ``df`` must have ``label``, ``prediction`` and ``loss`` columns.
    """
    return df.groupBy(*by).agg(
        F.count("*").alias("samples"),
        F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy"),
        F.avg("loss").alias("loss"),
    )


def batched_loss_and_accuracy(
    df: DataFrame, by: Sequence[str], batch_col: str
) -> DataFrame:
    """Like ``loss_and_accuracy``, but also return ``batches`` and ``batch_mean_loss``.

    ``batch_mean_loss`` averages the per-batch means, so partial and full batches have equal weight.
    """
    batches_df = df.groupBy(*by, batch_col).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.sum("loss").alias("total_loss"),
    )
    return batches_df.groupBy(*by).agg(
        F.sum("rows").alias("samples"),
        F.count("*").alias("batches"),
        (F.sum("correct") / F.sum("rows")).alias("accuracy"),
        (F.sum("total_loss") / F.sum("rows")).alias("loss"),
        F.avg(F.col("total_loss") / F.col("rows")).alias("batch_mean_loss"),
    )


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per ``label`` and ``prediction``, as input for the metrics below.

    The ``totals`` columns are summed in the same pass.
    """
    sums = (F.sum(name).alias(name) for name in totals)
    return df.groupBy(*by, "label", "prediction").agg(F.count("*").alias("rows"), *sums)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def _per_class_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_label, is_prediction = (
        F.col("class") == F.col(name) for name in ("label", "prediction")
    )
    support, predicted_positives, true_positives = (
        F.sum(F.when(condition, F.col("rows")).otherwise(0))
        for condition in (is_label, is_prediction, is_label & is_prediction)
    )
    return (
        counts_df.withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*by, "class")
        .agg(
            support.alias("support"),
            true_positives.alias("correct"),
            _safe_divide(true_positives, predicted_positives).alias("precision_value"),
            _safe_divide(true_positives, support).alias("recall_value"),
            _safe_divide(2 * true_positives, support + predicted_positives).alias("f1"),
        )
    )


def accuracy_and_f1(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``samples``, ``accuracy`` and ``weighted_f1`` (by support) from confusion counts."""
    num_samples = F.sum("support")
    return (
        _per_class_metrics(counts_df, by)
        .groupBy(*by)
        .agg(
            num_samples.alias("samples"),
            (F.sum("correct") / num_samples).alias("accuracy"),
            (F.sum(F.col("f1") * F.col("support")) / num_samples).alias("weighted_f1"),
        )
    )


def build_classification_report(
    counts_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and ``support`` from confusion counts.

    Every class that appears as a label or a prediction is included. ``report_line`` holds the class
    number or a summary row's name: ``accuracy``, ``macro`` (unweighted average) or ``weighted``
    (support-weighted average).
    """

    def build_line(name: Column, weight: Column, source_cols: Sequence[str]) -> Column:
        terms = (
            (F.col(src) * weight).alias(dst)
            for dst, src in zip(_METRIC_COLUMNS, source_cols)
        )
        return F.struct(
            name.alias("report_line"), weight.cast("bigint").alias("weight"), *terms
        )

    # Every report line is a weighted mean over classes; accuracy is recall weighted by support.
    report_lines = F.array(
        build_line(F.col("class").cast("string"), F.lit(1), _METRIC_COLUMNS),
        build_line(
            F.lit("accuracy"), F.col("support"), ["recall_value"] * len(_METRIC_COLUMNS)
        ),
        build_line(F.lit("macro"), F.lit(1), _METRIC_COLUMNS),
        build_line(F.lit("weighted"), F.col("support"), _METRIC_COLUMNS),
    )
    weighted_means = (
        (F.sum(name) / F.sum("weight")).alias(name) for name in _METRIC_COLUMNS
    )
    return (
        _per_class_metrics(counts_df, by)
        .select(*by, "support", F.inline(report_lines))
        .groupBy(*by, "report_line")
        .agg(*weighted_means, F.sum("support").alias("support"))
    )
