"""Jobs that transform passenger records into model-ready features."""

from featurelab.plans.passengers.features import (
    finished_features_preview,
    manifest_to_features,
    passenger_features_fixed,
    passenger_features_open,
)
from featurelab.plans.passengers.files import (
    manifest_csv_ingest,
    manifest_type_inference,
    ordered_split,
    passenger_csv_export,
)
from featurelab.plans.passengers.holdout import (
    holdout_feature_transform,
    train_survival_classifier,
)
from featurelab.plans.passengers.profile import (
    age_group_medians,
    category_levels,
    column_modes,
    numeric_histograms,
    passenger_describe,
    passenger_head_tail,
    passenger_profile,
    passenger_quartiles_approx,
)
from featurelab.plans.passengers.steps import (
    impute_age_and_port,
    impute_fare_approx_median,
    label_encode_columns,
    one_hot_indicators,
    passenger_derived_features,
    scaling_check,
    standardize_numeric,
)

__all__ = [
    "age_group_medians",
    "category_levels",
    "column_modes",
    "finished_features_preview",
    "holdout_feature_transform",
    "impute_age_and_port",
    "impute_fare_approx_median",
    "label_encode_columns",
    "manifest_csv_ingest",
    "manifest_to_features",
    "manifest_type_inference",
    "numeric_histograms",
    "one_hot_indicators",
    "ordered_split",
    "passenger_csv_export",
    "passenger_derived_features",
    "passenger_describe",
    "passenger_features_fixed",
    "passenger_features_open",
    "passenger_head_tail",
    "passenger_profile",
    "passenger_quartiles_approx",
    "scaling_check",
    "standardize_numeric",
    "train_survival_classifier",
]
