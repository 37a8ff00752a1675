import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from featurelab.functions.scores import (
    cross_entropy_from_logits,
    predict_class,
    cross_entropy_from_probabilities,
    softmax,
)
from featurelab.operators.metrics import (
    accuracy_and_f1,
    batched_loss_and_accuracy,
    confusion_counts,
    build_classification_report,
)
from featurelab.operators.robustness import compare_with_clean, summarize_noise_impact
from featurelab.plans import runs
from featurelab.runtime.bounded import create_local_df
from tests.support import read_report, collect_sorted_rows


def test_score_functions_handle_ties_and_extreme_values(spark):
    large_logits = F.lit([1000.0, 1000.0])
    scores_df = spark.range(1).select(
        predict_class(F.lit([1.0, 3.0, 3.0])),
        softmax(large_logits),
        cross_entropy_from_logits(large_logits, F.lit(0)),
        cross_entropy_from_probabilities(F.lit([0.0, 1.0]), F.lit(0)),
    )
    assert tuple(scores_df.first()) == (
        1,
        [0.5, 0.5],
        math.log(2),
        pytest.approx(-math.log(1e-7)),
    )


def test_classification_report_scores_unpredicted_class_as_zero(spark):
    pairs = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]
    confusion_df = confusion_counts(
        create_local_df(spark, pairs, "label int, prediction int")
    )
    expected = [
        ("0", 2 / 3, 2 / 3, 2 / 3, 3),
        ("1", 1 / 3, 1 / 2, 0.4, 2),
        ("2", 0, 0, 0, 1),
        ("accuracy", 0.5, 0.5, 0.5, 6),
        ("macro", 1 / 3, 7 / 18, 16 / 45, 6),
        ("weighted", 4 / 9, 0.5, 7 / 15, 6),
    ]
    assert collect_sorted_rows(build_classification_report(confusion_df)) == list(
        map(pytest.approx, expected)
    )


def test_accuracy_and_f1_match_mllib(spark):
    df = spark.range(500).selectExpr(
        "double(id % 7 % 4) label", "double(id % 5) prediction"
    )
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in ("accuracy", "f1")
    ]
    assert accuracy_and_f1(confusion_counts(df)).first() == pytest.approx(
        (500, *expected)
    )


def test_partial_batch_has_equal_weight_only_in_batch_mean(spark):
    rows = [(0, 1, 1, 1.0), (0, 1, 1, 1.0), (0, 1, 1, 1.0), (1, 1, 0, 5.0)]
    df = create_local_df(
        spark, rows, "batch int, label int, prediction int, loss double"
    )
    assert collect_sorted_rows(batched_loss_and_accuracy(df, [], "batch")) == [
        (4, 2, 0.75, 2, 3)
    ]


@pytest.mark.parametrize(
    ("accuracies", "drops", "verdict"),
    [
        ((0.8, 0.6, 0.9), (25, -12.5), "semantic"),
        ((0.8, 0.4, 0.4), (50, 50), "syntactic"),
        ((0.0, 0.0, 0.5), (None, None), None),
    ],
)
def test_accuracy_drops_are_relative_and_ties_resolve_to_syntactic(
    spark, accuracies, drops, verdict
):
    rows = zip(
        ["clean", "semantic", "syntactic"], [0.0, 0.2, 0.2], accuracies, accuracies
    )
    results_df = create_local_df(
        spark,
        rows,
        "noise_type string, noise_level double, accuracy double, weighted_f1 double",
    )
    assert collect_sorted_rows(summarize_noise_impact(results_df, [])) == [
        pytest.approx((*accuracies, *drops, verdict))
    ]
    _, *noisy_rows = compare_with_clean(results_df).orderBy("noise_type").collect()
    assert [row.drop_pct for row in noisy_rows] == pytest.approx(drops)
    assert {row.most_harmful for row in noisy_rows} == {verdict or "syntactic"}


def test_rows_with_invalid_scores_are_counted_once(spark, awkward_data, tmp_path):
    runs.epoch_metrics(spark, awkward_data, str(tmp_path))
    assert read_report(tmp_path, "unusable_rows") == 9
