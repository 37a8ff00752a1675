"""Strict CSV record parsing. Unlike Spark's reader, it never repairs malformed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Field values treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_record(line: Column, field_count: int) -> Column:
    """Split a line into raw fields, keeping quotes; null on bad quoting or a wrong field count."""
    is_valid = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{field_count - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_valid, fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a ``split_record`` field and unescape the quotes inside them."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def missing_marker_to_null(raw_value: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~raw_value.isin(list(MISSING_MARKERS)), raw_value)


def parse_value(raw_value: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is invalid.

    Integers must be optionally signed digits that fit the type; other numbers, finite decimals.
    """
    value = raw_value.try_cast(data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return F.when(raw_value.rlike(_INTEGER_PATTERN), value)
    if isinstance(data_type, FractionalType):
        return F.when(
            raw_value.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
        )
    return value
