"""Analysis of training run logs: scores, learning curves and final results."""

from featurelab.plans.runs.history import (
    best_model_gain,
    convergence_by_family,
    final_comparison,
    framework_average,
    learning_curves,
    training_time_comparison,
)
from featurelab.plans.runs.scores import (
    class_probabilities,
    classification_report,
    epoch_metrics,
    logged_noise_curves,
    noise_drop_verdict,
)

__all__ = [
    "best_model_gain",
    "class_probabilities",
    "classification_report",
    "convergence_by_family",
    "epoch_metrics",
    "final_comparison",
    "framework_average",
    "learning_curves",
    "logged_noise_curves",
    "noise_drop_verdict",
    "training_time_comparison",
]
