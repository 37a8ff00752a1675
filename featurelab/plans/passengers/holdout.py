"""Jobs that fit on the first 70% of passengers and transform or score the holdout set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.scores import sigmoid
from featurelab.operators.scaling import Standardizer
from featurelab.operators.splits import TEST, TRAIN, VAL, OrderedSplit
from featurelab.plans.passengers.preparation import (
    BASE_FEATURES,
    FIXED_INDICATORS,
    KEY,
    PassengerPreprocessor,
    select_fixed_features,
    read_passengers,
)
from featurelab.sources.fitted_state import load_fitted, save_fitted
from featurelab.sources.output import OutputFolder

LABEL = "survived"
INPUT_COLUMNS = [name for name in (*BASE_FEATURES, *FIXED_INDICATORS) if name != LABEL]


@dataclass(frozen=True)
class SurvivalModel:
    """A logistic regression on the fixed features, bundled with its fitted preprocessor.

    Class and sex are standardized like the other numeric features, so filling nulls with 0 is
    equivalent to mean imputation for every nullable input.
    """

    preparation: PassengerPreprocessor
    centring: Standardizer
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, passengers: DataFrame) -> SurvivalModel:
        """Fit preprocessing on all rows and train the classifier on rows labelled 0 or 1."""
        preprocessor = PassengerPreprocessor.fit(passengers)
        features = select_fixed_features(preprocessor.transform(passengers))
        scaler = Standardizer.fit(features, ["pclass", "sex_encoded"])
        labelled_df = _build_model_inputs(features, scaler).filter(
            F.col(LABEL).isin(0, 1)
        )
        if labelled_df.isEmpty():
            return cls(preprocessor, scaler, dict.fromkeys(INPUT_COLUMNS, 0.0), 0.0)
        estimator = LogisticRegression(
            labelCol=LABEL, family="binomial", regParam=1e-3, tol=1e-4
        )
        model = estimator.fit(
            labelled_df.withColumn("features", array_to_vector(F.array(*INPUT_COLUMNS)))
        )
        weights = dict(zip(INPUT_COLUMNS, model.coefficients.toArray().tolist()))
        return cls(preprocessor, scaler, weights, model.intercept)

    def transform(self, passengers: DataFrame) -> DataFrame:
        """Return each passenger's label, survival ``probability`` and ``prediction``."""
        inputs = _build_model_inputs(
            select_fixed_features(self.preparation.transform(passengers)), self.centring
        )
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        probability = sigmoid(sum(terms, F.lit(self.intercept)))
        scored_df = inputs.select(KEY, LABEL, probability.alias("probability"))
        return scored_df.withColumn(
            "prediction", (F.col("probability") > 0.5).cast("int")
        )


def _build_model_inputs(features: DataFrame, scaler: Standardizer) -> DataFrame:
    return scaler.transform(features).fillna(0, subset=INPUT_COLUMNS)


def _split_train_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    passengers = read_passengers(spark, data_dir)
    split = OrderedSplit.fit(passengers, KEY)
    return split.rows(passengers, TRAIN), split.rows(passengers, VAL, TEST)


def holdout_feature_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on training rows, save and reload it, then transform the holdout set."""
    state_path = OutputFolder.for_job(
        spark, output_dir, "holdout_feature_transform"
    ).path("preparation")
    train_df, holdout_df = _split_train_holdout(spark, data_dir)
    save_fitted(spark, state_path, PassengerPreprocessor.fit(train_df))
    preprocessor = load_fitted(spark, state_path, PassengerPreprocessor)
    return preprocessor.transform(holdout_df).select(
        KEY,
        F.col("age").alias("age_z"),
        F.col("fare").alias("fare_z"),
        "embarked",
        "sex_encoded",
        preprocessor.indicators.flags("deck").alias("deck_flags"),
    )


def train_survival_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a survival classifier, save it with its preprocessor, and score the holdout set."""
    output = OutputFolder.for_job(spark, output_dir, "train_survival_classifier")
    train_df, holdout_df = _split_train_holdout(spark, data_dir)
    model = SurvivalModel.fit(train_df)
    save_fitted(spark, output.path("model"), model)
    return model.transform(holdout_df)
