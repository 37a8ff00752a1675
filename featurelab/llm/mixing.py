"""Upsample and downsample the sources of a corpus to reach target token proportions.

``compute_source_sizes`` returns one row per source. Add a ``weight`` column, by a join or with
``assign_weights_round_robin``, derive the sampling rates with ``plan_mix``, and apply them with
``mix``. A null source is treated like any other. Sources may be numerous and skewed in size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, seeded_hash
from featurelab.llm.expressions import unique_column_name, word_count
from featurelab.operators.lookup import LookupTable
from featurelab.operators.ordering import Ordering
from featurelab.runtime.storage import materialize_as_parquet


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` (by default the word count of ``text``) per ``source`` as ``source_size``.

    A null text or size counts as 0. The result is materialized, so the corpus is scanned once.
    """
    size = word_count(F.col("text")) if size is None else size
    total = F.sum(F.zeroifnull(size)).alias("source_size")
    return materialize_as_parquet(
        docs.groupBy(F.col("source").cast("string").alias("source")).agg(total),
        "sources",
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    keyed_df = sources.select("source", "source_size", _source_sort_key().alias("key"))
    weight_idx = (F.col("row_index") % len(weights)).cast("int")
    weight = F.array(*map(F.lit, weights))[weight_idx].alias("weight")
    return Ordering(keyed_df, ["key"]).number().select("source", "source_size", weight)


def plan_mix(
    sources: DataFrame, budget: float = 1.0, max_repeats: float = 2.0
) -> DataFrame:
    """Add each source's ``target`` size and sampling ``rate``.

    Allocates ``budget`` times the total size in proportion to ``weight``. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to sources with spare
    capacity. A source that is empty or has no positive weight gets a target of 0.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize_as_parquet(
        sources.select("source", size, weight.alias("weight")), "source_weights"
    )
    capacity = F.when(weight > 0, size * float(max_repeats)).otherwise(0.0)

    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * size_per_weight
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, capacity))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        size_per_weight = (budget * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped

    plan = sources.withColumn("target", F.least(capacity, weight * size_per_weight))
    return plan.withColumn("rate", F.zeroifnull(F.try_divide("target", "source_size")))


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's number of ``copies``, along with its ``source_size`` and ``target``.

    A document gets ``floor(rate)`` copies, plus one with probability equal to the fractional part.
    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic, and rows with the same
    id (including null) share a random value. Sources missing from the plan get no copies. Existing
    columns with these three names are replaced.
    """
    key_col = unique_column_name(docs, "source_key")
    plan_col = unique_column_name(docs, "planned")
    plan_struct = F.struct("source_size", "target", "rate").alias(plan_col)
    plan_lookup = LookupTable(
        plan.select(_source_sort_key().alias(key_col), plan_struct), [key_col]
    )
    rate = F.zeroifnull(F.col(plan_col)["rate"])
    doc_hash = seeded_hash(seed, "mix", F.col("doc_id").cast("bigint"))
    has_extra_copy = F.shiftrightunsigned(doc_hash, 11) / 2.0**53 < rate - F.floor(rate)
    new_columns = {
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": F.floor(rate).cast("int") + has_extra_copy.cast("int"),
    }
    joined_df = plan_lookup.attach(
        docs.withColumn(key_col, _source_sort_key()), plan_col
    )
    return joined_df.withColumns(new_columns).drop(key_col, plan_col)


def mix(docs: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each row of ``docs``, unchanged, once per copy assigned by ``with_copy_counts``."""
    copy_counts = with_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("row")), plan, seed
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return copy_counts.select("row", repeats).select("row.*")


def _source_sort_key() -> Column:
    """Return a non-null string key that sorts like ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))
