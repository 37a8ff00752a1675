"""Categorical encoders. Values are matched exactly, and null is never treated as a category."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.features import equals_flag, one_hot_vector
from featurelab.operators.levels import count_levels
from featurelab.operators.lookup import LookupTable
from featurelab.operators.ordering import Ordering
from featurelab.runtime.bounded import collect_bounded, nested_literal
from featurelab.runtime.storage import checkpoint

# One-hot encoding adds an indicator per level to every row; use LabelEncoder above this limit.
MAX_LEVELS = 100_000


@dataclass(frozen=True)
class LabelEncoder:
    """Maps distinct values to 0-based indices in ascending order, with no cardinality limit."""

    column: str
    codes: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> LabelEncoder:
        classes_df = checkpoint(
            df.select(column).filter(F.col(column).isNotNull()).distinct()
        )
        indexed_df = Ordering(classes_df, [column]).number()
        codes_df = indexed_df.select(column, F.col("row_index").alias("code"))
        return cls(column, LookupTable.compute(codes_df, [column]))

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the encoded value as ``output_col``. Null and unseen values map to null."""
        return self.codes.attach(df, output_col)


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encodes string columns. Null and unseen values encode as all zeros."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], seen_by: str | None = None
    ) -> OneHotEncoder:
        """Learn each column's levels, ordered by value or, if given, by minimum ``seen_by``."""
        level_rows = collect_bounded(
            count_levels(df, columns, seen_by), MAX_LEVELS, "levels"
        )
        levels = {column: [] for column in columns}
        for row in sorted(
            level_rows, key=itemgetter("first_seen" if seen_by else "value")
        ):
            levels[row["column_name"]].append(row["value"])
        return cls(levels)

    def names(self, column: str) -> list[str]:
        """Return the indicator names in order, e.g. ``Deck_A`` for level ``A`` of ``deck``."""
        return [indicator_prefix(column) + level for level in self.levels[column]]

    def flags(self, column: str) -> Column:
        """Return the one-hot encoding of ``column`` as a single array column."""
        levels = list(self.levels[column])
        position = F.array_position(
            nested_literal(levels, "array<string>"), F.col(column)
        )
        return one_hot_vector(position - 1, len(levels))

    def transform(self, df: DataFrame) -> DataFrame:
        """Append one indicator column per level."""
        indicators = {
            name: equals_flag(F.col(column), level)
            for column, levels in self.levels.items()
            for name, level in zip(self.names(column), levels)
        }
        aliases = _deduplicate_column_names(list(indicators), taken=df.columns)
        return df.select(
            "*", *(flag.alias(aliases[name]) for name, flag in indicators.items())
        )


def indicator_prefix(column: str) -> str:
    return f"{column.capitalize()}_"


def _deduplicate_column_names(
    names: Sequence[str], taken: Sequence[str]
) -> dict[str, str]:
    """Map each name to a unique alias not in ``taken``, adding a numeric suffix on collision.

    Spark column names are case-insensitive, so ``Deck_c`` becomes ``Deck_c_2`` if ``Deck_C`` is
    also present.
    """
    used_names = {name.lower() for name in taken}
    aliases = {}
    for name in sorted(names):
        alias, suffix = name, 1
        while alias.lower() in used_names:
            suffix += 1
            alias = f"{name}_{suffix}"
        used_names.add(alias.lower())
        aliases[name] = alias
    return aliases
