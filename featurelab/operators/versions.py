"""Deduplicate versioned records by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``. Nulls sort lowest.

    Unlike a ranking window, partial aggregation reduces skewed keys before the shuffle.
    """
    row = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, F.struct(*version_columns)).alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )
