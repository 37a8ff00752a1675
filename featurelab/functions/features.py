"""Scalar features derived from the other fields of a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.runtime.bounded import nested_literal


def presence_flag(value: Column) -> Column:
    """Return 1 if the value is not null, otherwise 0."""
    return value.isNotNull().cast("int")


def equals_flag(value: Column, target: object) -> Column:
    """Return 1 if the value equals ``target``, otherwise 0, using null-safe equality."""
    return value.eqNullSafe(target).cast("int")


def sum_feature(values: Sequence[Column], offset: int = 0) -> Column:
    """Sum the values and ``offset`` using at least 64 bits; null if any value is null."""
    return sum(values, F.lit(offset).cast("bigint"))


def _text_or_default(text: Column, default: str | None) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def extract_pattern(text: Column, pattern: str, default: str | None = None) -> Column:
    """Extract group 1 of the first regex match, or ``default`` if it is missing or empty."""
    return _text_or_default(F.regexp_extract(text, pattern, 1), default)


def first_char(text: Column, default: str | None = None) -> Column:
    """Return the first character unchanged, or ``default`` for null or empty text."""
    return _text_or_default(F.substring(text, 1, 1), default)


def collapse_rare(
    value: Column, categories: Sequence[str], default: str = "Rare"
) -> Column:
    """Replace values not in ``categories``, including null, with ``default``."""
    category_map = nested_literal(
        dict(zip(categories, categories)), "map<string,string>"
    )
    return F.coalesce(F.try_element_at(category_map, value), F.lit(default))


def map_encode(
    value: Column, mapping: Mapping[str, int], *, strict: bool = False
) -> Column:
    """Encode values with a fixed mapping. Unmapped values become null, or raise if ``strict``."""
    code = F.try_element_at(nested_literal(dict(mapping), "map<string,int>"), value)
    if not strict:
        return code
    return F.coalesce(
        code, F.raise_error(F.format_string("no code for the value '%s'", value))
    )


def one_hot_vector(index: Column, length: int, element_type: str = "int") -> Column:
    """One-hot encode a 0-based ``index``. A null or out-of-range index gives all zeros."""
    template = nested_literal(
        [0] * length + [1] + [0] * length, f"array<{element_type}>"
    )
    leading_zeros = (
        F.when(index.between(0, length - 1), index).otherwise(length).cast("int")
    )
    return F.slice(template, length + 1 - leading_zeros, length)


def label_to_name(label: Column, class_names: Sequence[str]) -> Column:
    """Return the class name for a 0-based label, or null if the label is out of range."""
    return F.get(nested_literal(list(class_names), "array<string>"), label)


def has_no_nulls(values: Column) -> Column:
    """Check that a numeric array and its elements are non-null, avoiding interpreted ``exists``.

    ``array_contains`` is false only if the array has no nulls, giving a fast path for most arrays.
    """
    sentinel_absent = ~F.array_contains(values, F.lit(-1).cast("tinyint"))
    null_absent = F.size(F.array_except(F.array(F.lit(None)), values)) == 1
    return (sentinel_absent | null_absent).eqNullSafe(True)
