"""Measure model robustness from results with one row per ``by`` group and noise condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.operators.noise import (
    CLEAN,
    COMPARISON_LEVEL,
    NOISE_TYPES,
    SEMANTIC,
    SYNTACTIC,
)


def performance_drop(clean: Column, noisy: Column) -> Column:
    """Return the relative drop in percent: negative if noise helped, null if ``clean`` is 0."""
    return F.try_divide(100 * (clean - noisy), clean)


def most_harmful_noise(semantic_drop: Column, syntactic_drop: Column) -> Column:
    """Return ``SEMANTIC`` if its drop is strictly larger, otherwise ``SYNTACTIC``."""
    return F.when(semantic_drop > syntactic_drop, SEMANTIC).otherwise(SYNTACTIC)


def _metric_for_condition(
    noise_type: str, metric: str, level: float | None = None
) -> Column:
    predicate = F.col("noise_type") == noise_type
    if level is not None:
        predicate &= F.col("noise_level") == level
    return F.max(F.when(predicate, F.col(metric)))


def _accuracy_drops(level: float | None) -> list[Column]:
    baseline = _metric_for_condition(CLEAN, "accuracy")
    return [
        performance_drop(baseline, _metric_for_condition(noise, "accuracy", level))
        for noise in NOISE_TYPES
    ]


def compare_with_clean(
    results: DataFrame, by: Sequence[str] = (), level: float = COMPARISON_LEVEL
) -> DataFrame:
    """Add ``clean_accuracy``, ``clean_f1``, ``drop_pct``, and ``most_harmful`` at ``level``."""
    result_struct = F.struct(*(name for name in results.columns if name not in by))
    return (
        results.groupBy(*by)
        .agg(
            F.collect_list(result_struct).alias("conditions"),
            _metric_for_condition(CLEAN, "accuracy").alias("clean_accuracy"),
            _metric_for_condition(CLEAN, "weighted_f1").alias("clean_f1"),
            most_harmful_noise(*_accuracy_drops(level)).alias("most_harmful"),
        )
        .select(
            *by, F.inline("conditions"), "clean_accuracy", "clean_f1", "most_harmful"
        )
        .withColumn(
            "drop_pct", performance_drop(F.col("clean_accuracy"), F.col("accuracy"))
        )
    )


def summarize_noise_impact(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return accuracies and drops for each group that has a result for every ``noise_type``.

    The drops and ``most_harmful`` are null when the clean accuracy is 0.
    """
    accuracies = {
        f"{noise}_accuracy": _metric_for_condition(noise, "accuracy")
        for noise in (CLEAN, *NOISE_TYPES)
    }
    drops = _accuracy_drops(level=None)
    return (
        results.groupBy(*by)
        .agg(
            *(accuracy.alias(name) for name, accuracy in accuracies.items()),
            *(
                drop.alias(f"{noise}_drop_pct")
                for noise, drop in zip(NOISE_TYPES, drops)
            ),
            F.when(drops[0].isNotNull(), most_harmful_noise(*drops)).alias(
                "most_harmful"
            ),
        )
        .dropna(subset=list(accuracies))
    )


def noise_curves(results: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pivot metrics by noise type per group and ``noise_level``. A missing type has 0 samples."""
    aggregates = []
    for noise in NOISE_TYPES:
        aggregates += [
            F.zeroifnull(_metric_for_condition(noise, "samples")).alias(
                f"{noise}_samples"
            ),
            _metric_for_condition(noise, "accuracy").alias(f"{noise}_accuracy"),
            _metric_for_condition(noise, "weighted_f1").alias(f"{noise}_f1"),
        ]
    noisy_results = results.filter(F.col("noise_type").isin(*NOISE_TYPES))
    return noisy_results.groupBy(*by, "noise_level").agg(*aggregates)
