"""Approximate a vocabulary using bounded-size sketches, without shuffling all distinct tokens.

Each task builds a Misra-Gries sketch for token frequencies and a k-minimum values (KMV) sketch for
cardinality. Both are emitted as rows and merged by summing counts per token and keeping the
smallest hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.text import SPECIAL_TOKENS
from featurelab.operators.vocabulary import max_vocabulary_words
from featurelab.runtime.bounded import collect_bounded, create_local_df
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import working_tables

_MAX_SKETCH_HASHES = 2**14
_SKETCH_SCHEMA = "token string, freq bigint, hash double"


def estimate_vocabulary(
    df: DataFrame, tokens: Column, size: int, error: float = 1e-5
) -> DataFrame:
    """Estimate the most frequent tokens in a single pass over the input.

    Each ``freq_estimate`` is at most ``error`` times ``total_tokens`` below the true count, and
    ``distinct_tokens`` has a standard error below one percent.
    """
    spark = df.sparkSession
    max_words = max_vocabulary_words(size)
    build_sketch = partial(
        _sketch_partition, counters=max(math.ceil(1 / error), max_words)
    )
    with working_tables(spark, "token_summaries") as materialize:
        sketches = materialize(
            df.select(tokens.alias("tokens")).mapInArrow(build_sketch, _SKETCH_SCHEMA)
        )
        counts = (
            sketches.dropna(subset="token")
            .groupBy("token")
            .agg(F.sum("freq").alias("freq"))
        )
        top_tokens = counts.orderBy(F.desc("freq"), "token").limit(max_words)
        min_hashes = (
            sketches.select("hash")
            .dropna()
            .distinct()
            .orderBy("hash")
            .limit(_MAX_SKETCH_HASHES)
        )
        top_tokens, (hash_count, kth_hash), (total_tokens,) = run_in_parallel(
            spark,
            lambda: collect_bounded(top_tokens, max_words, "words"),
            min_hashes.agg(F.count("*"), F.max("hash")).first,
            sketches.agg(F.sum("freq")).first,
        )
    distinct_count = (
        hash_count
        if hash_count < _MAX_SKETCH_HASHES
        else round((hash_count - 1) / kth_hash)
    )
    return create_local_df(
        spark,
        [
            (token_id, row["token"], max(row["freq"], 1), distinct_count, total_tokens)
            for token_id, row in enumerate(top_tokens, len(SPECIAL_TOKENS))
        ],
        "token_id int, token string, freq_estimate bigint, distinct_tokens bigint, "
        "total_tokens bigint",
    )


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Sketch a partition as one row per counter, one per KMV hash, and one for the residual count."""
    counts = pa.table(
        {"token": pa.array([], pa.string()), "freq": pa.array([], pa.int64())}
    )
    min_hashes, total_tokens = np.zeros(0), 0
    for batch in batches:
        tokens = batch["tokens"].flatten().cast(pa.string())
        distinct_tokens, freqs = pc.value_counts(tokens).flatten()
        total_tokens += len(tokens)
        batch_hashes = pd.util.hash_array(
            distinct_tokens.to_numpy(zero_copy_only=False), categorize=False
        )
        min_hashes = np.union1d(min_hashes, batch_hashes / 2**64)[:_MAX_SKETCH_HASHES]

        combined = pa.concat_tables(
            [counts, pa.table([distinct_tokens, freqs], counts.column_names)]
        )
        counts = combined.group_by("token", use_threads=False).aggregate(
            [("freq", "sum")]
        )
        counts = counts.rename_columns({"freq_sum": "freq"})
        if len(counts) > counters:
            # Keep counters that reach zero so that uniform frequencies still yield enough tokens.
            ranked = counts.sort_by([("freq", "descending")])
            decremented = pc.subtract(ranked["freq"], ranked["freq"][counters])
            counts = ranked.set_column(1, "freq", decremented).slice(0, counters)

    residual_count = total_tokens - (pc.sum(counts["freq"]).as_py() or 0)
    tables = [
        counts,
        pa.table({"freq": [residual_count]}),
        pa.table({"hash": min_hashes}),
    ]
    yield from pa.concat_tables(tables, promote_options="default").to_batches()
