"""Image jobs for preprocessing, feature extraction, inference and classifier training."""

from featurelab.plans.images.datasets import (
    channel_stats,
    image_class_balance,
    image_dataset_normalized,
    image_dataset_standardized,
    image_validation,
)
from featurelab.plans.images.stored_models import (
    conv_features,
    conv_network_scores,
    dense_network_scores,
    stored_network_comparison,
)
from featurelab.plans.images.views import (
    filter_minmax,
    image_layouts,
    image_minmax,
    image_preview,
)

__all__ = [
    "channel_stats",
    "conv_features",
    "conv_network_scores",
    "dense_network_scores",
    "filter_minmax",
    "image_class_balance",
    "image_dataset_normalized",
    "image_dataset_standardized",
    "image_layouts",
    "image_minmax",
    "image_preview",
    "image_validation",
    "stored_network_comparison",
]
