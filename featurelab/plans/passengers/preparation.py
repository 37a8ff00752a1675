"""Passenger feature preprocessing: imputation, feature derivation, encoding and scaling."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.features import (
    collapse_rare,
    equals_flag,
    extract_pattern,
    first_char,
    map_encode,
    presence_flag,
    sum_feature,
)
from featurelab.operators.columns import missing_to_null
from featurelab.operators.encoding import LabelEncoder, OneHotEncoder
from featurelab.operators.imputation import GroupMedianImputer, ModeImputer
from featurelab.operators.scaling import Standardizer
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import checkpoint
from featurelab.sources.tables import read_table

KEY = "passenger_id"
AGE_GROUP_COLUMNS = ("pclass", "sex")
SCALED_COLUMNS = ("age", "fare", "sibsp", "parch", "family_size")
CATEGORICAL_COLUMNS = ("embarked", "title", "deck")
BASE_FEATURES = (
    "survived",
    "pclass",
    "age",
    "sex_encoded",
    "fare",
    "sibsp",
    "parch",
    "family_size",
    "is_alone",
    "has_cabin",
)

# The title is the first sequence of letters followed by a period. Uncommon titles become "Rare".
TITLE_PATTERN = r"([A-Za-z]+)\."
COMMON_TITLES = ("Mr", "Miss", "Mrs", "Master")
UNKNOWN = "Unknown"

# Static encoding for sex, and the levels that are one-hot encoded in the fixed feature schema.
SEX_CODES = {"female": 0, "male": 1}
FIXED_LEVELS = {
    "embarked": ("C", "Q", "S"),
    "title": ("Master", "Miss", "Mr", "Mrs", "Rare"),
    "deck": ("A", "B", "C", "D", "E", "F", "G"),
}
FIXED_INDICATORS = {
    f"{column}_{level.lower()}": (column, level)
    for column, levels in FIXED_LEVELS.items()
    for level in levels
}


@dataclass(frozen=True)
class PreprocessingConfig:
    """Preprocessing options that vary between feature jobs.

    ``seen_by`` is the column used to order levels and break mode ties by first appearance instead
    of by value. ``missing_deck`` is the deck category for passengers without a cabin.
    ``sex_codes`` is a static mapping used instead of a fitted label encoder.
    """

    seen_by: str | None = None
    missing_deck: str | None = None
    sex_codes: Mapping[str, int] | None = None


FIXED_CONFIG = PreprocessingConfig()
OPEN_CONFIG = PreprocessingConfig(
    seen_by=KEY, missing_deck=UNKNOWN, sex_codes=SEX_CODES
)


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passengers table, converting NaN and empty strings to null."""
    return missing_to_null(read_table(spark, data_dir, "passengers"))


def family_size() -> Column:
    return sum_feature([F.col("sibsp"), F.col("parch")], offset=1)


def raw_title(default: str | None = None) -> Column:
    return extract_pattern(F.col("full_name"), TITLE_PATTERN, default)


def with_derived_features(
    passengers: DataFrame, missing_deck: str | None = None
) -> DataFrame:
    """Add the unscaled row-level cabin, family and title features."""
    size = family_size()
    return passengers.withColumns(
        {
            "has_cabin": presence_flag(F.col("cabin")),
            "deck": first_char(F.col("cabin"), missing_deck),
            "family_size": size,
            "is_alone": equals_flag(size, 1),
            "title": collapse_rare(raw_title(), COMMON_TITLES),
        }
    )


@dataclass(frozen=True)
class PassengerPreprocessor:
    """Fitted imputers, encoders and scaler that can be applied to any passenger dataset.

    Both ``fit`` and ``transform`` expect missing values as null.
    """

    rules: PreprocessingConfig
    ages: GroupMedianImputer
    scaler: Standardizer
    ports: ModeImputer
    indicators: OneHotEncoder
    sexes: LabelEncoder | None

    @classmethod
    def fit(
        cls, passengers: DataFrame, config: PreprocessingConfig = FIXED_CONFIG
    ) -> PassengerPreprocessor:
        """Fit the imputers, encoders and scaler.

        The scaler is fitted after age imputation, and the one-hot encoder after port imputation.
        The input is scanned twice: once for the grouped counts that provide the medians, mode,
        levels and sex codes, and once for the scaling statistics.
        """
        derived = with_derived_features(passengers, config.missing_deck)
        grouped = derived.groupBy(*AGE_GROUP_COLUMNS, "age", *CATEGORICAL_COLUMNS)
        counts = checkpoint(
            grouped.agg(F.count("*").alias("rows"), F.min(KEY).alias(KEY))
        )

        def fit_numeric_stages() -> tuple[GroupMedianImputer, Standardizer]:
            age_imputer = GroupMedianImputer.from_counts(
                counts, "age", AGE_GROUP_COLUMNS, weight="rows"
            )
            return age_imputer, Standardizer.fit(
                age_imputer.transform(derived), SCALED_COLUMNS
            )

        def fit_categorical_stages() -> tuple[ModeImputer, OneHotEncoder]:
            port_imputer = ModeImputer.fit(
                counts, "embarked", config.seen_by, weight="rows"
            )
            return port_imputer, OneHotEncoder.fit(
                port_imputer.transform(counts), CATEGORICAL_COLUMNS, config.seen_by
            )

        def fit_sex_encoder() -> LabelEncoder | None:
            return None if config.sex_codes else LabelEncoder.fit(counts, "sex")

        numeric_stages, categorical_stages, sex_encoder = run_in_parallel(
            passengers.sparkSession,
            fit_numeric_stages,
            fit_categorical_stages,
            fit_sex_encoder,
        )
        return cls(config, *numeric_stages, *categorical_stages, sex_encoder)

    def fill(self, passengers: DataFrame) -> DataFrame:
        return self.ports.transform(self.ages.transform(passengers))

    def transform(self, passengers: DataFrame) -> DataFrame:
        """Impute ages and ports, derive features, encode sex and standardize ``SCALED_COLUMNS``."""
        derived = with_derived_features(self.fill(passengers), self.rules.missing_deck)
        if self.sexes is None:
            sex_code = map_encode(F.col("sex"), self.rules.sex_codes)
            encoded = derived.withColumn("sex_encoded", sex_code)
        else:
            label_encoded = self.sexes.transform(derived, "sex_encoded")
            encoded = label_encoded.withColumn(
                "sex_encoded", F.col("sex_encoded").cast("int")
            )
        return self.scaler.transform(encoded)


def select_fixed_features(preprocessed: DataFrame) -> DataFrame:
    """Select the key, base features and ``FIXED_INDICATORS`` from preprocessed passengers."""
    indicators = (
        equals_flag(F.col(column), level).alias(name)
        for name, (column, level) in FIXED_INDICATORS.items()
    )
    return preprocessed.select(KEY, *BASE_FEATURES, *indicators)
