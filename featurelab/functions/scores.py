"""Per-row predictions, activations and losses computed from a model's class scores."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.features import has_no_nulls

# Keeps the loss finite when a model assigns zero probability to the true class.
MIN_PROBABILITY = 1e-7


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def all_finite(scores: Column) -> Column:
    """Check that the array is non-empty and has no null, NaN or infinite scores."""
    # NaN sorts above infinity, and the min and max of an empty array are null.
    is_finite = (F.array_min(scores) > -math.inf) & (F.array_max(scores) < math.inf)
    return is_finite.eqNullSafe(True) & has_no_nulls(scores)


def predict_class(scores: Column) -> Column:
    """Return the 0-based argmax of the scores, breaking ties by lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def _sum_shifted_exp(logits: Column, max_logit: Column) -> Column:
    return F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )


def softmax(logits: Column) -> Column:
    """Convert logits to class probabilities, subtracting the maximum to avoid overflow."""
    return _bind_once(
        F.array_max(logits).cast("double"),
        lambda max_logit: _bind_once(
            _sum_shifted_exp(logits, max_logit),
            lambda exp_sum: F.transform(
                logits, lambda logit: F.exp(logit - max_logit) / exp_sum
            ),
        ),
    )


def sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def cross_entropy_from_logits(logits: Column, label: Column) -> Column:
    """Compute per-row cross-entropy from logits, using log-sum-exp for numerical stability."""
    return _bind_once(
        F.array_max(logits).cast("double"),
        lambda max_logit: F.log(_sum_shifted_exp(logits, max_logit))
        + (max_logit - F.get(logits, label)),
    )


def cross_entropy_from_probabilities(probabilities: Column, label: Column) -> Column:
    """Compute per-row cross-entropy from class probabilities."""
    return -F.log(
        F.greatest(F.get(probabilities, label).cast("double"), F.lit(MIN_PROBABILITY))
    )
