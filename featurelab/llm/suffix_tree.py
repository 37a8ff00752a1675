"""Document scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the smoothed unigram distribution of the training tokens. A longer context becomes a
state if it is frequent and its next-token distribution diverges significantly from that of its
suffix. Each token is scored by the longest state that ends just before it. The tree grows with the
corpus, so it is stored in Spark tables keyed by 64-bit n-gram hashes.

Frequent n-grams are mined level by level with Apriori pruning, one corpus pass per length: an
n-gram is skipped if its (n-1)-gram prefix or suffix is known to be infrequent.

A text's log probability is a sum over its n-grams. A state adds its backoff weight, and a state
followed by a frequent successor adds a correction from the backoff estimate to the direct one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import enumerate_elements, lengths_to_offsets
from featurelab.llm.arrow_text import add_columns, to_binary_array
from featurelab.llm.expressions import sanitized_text
from featurelab.llm.key_tables import BloomFilter, LocalWeights, pack_table, sum_weights
from featurelab.llm.packed_counts import (
    MAX_BUCKET_BYTES,
    choose_bucket_count,
    count_keys,
    count_pairs,
    hash_pairs,
)
from featurelab.llm.word_keys import compute_word_keys
from featurelab.runtime.session import short_lived_shuffles
from featurelab.runtime.storage import materialize_as_parquet, working_tables

_END_OF_TEXT = 0
_TOKEN_BYTES = 8
# N-gram keys are larger than the source text, so score in several passes to limit peak disk usage.
_SCORING_PASSES = 4
_WEIGHT_COLUMNS = ("known", "root_gain", "context_gain")
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens bigint, head_known double, head_root_gain double, head_context_gain double, "
    "keys binary"
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. Tokens are ASCII-lowercased words, plus one end-of-text token per text.

    ``gains`` holds an n-gram's ``key``, its ``count`` and the ``context_gain`` each occurrence adds
    to a score. An n-gram gets one row if it is a state, and one if it is a state plus a successor.
    ``states_by_length`` holds the number of retained contexts of each length, starting at one.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    smoothing: float
    gains: DataFrame
    states_by_length: list[int]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        depth: int = 3,
        *,
        min_count: int = 3,
        min_divergence: float = 1.0,
        smoothing: float = 0.1,
        discount: float = 0.75,
    ) -> SuffixTree:
        """Learn contexts of up to ``depth`` tokens from each full ``text``, treating null as empty.

        An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
        A context is retained if its count times its Kullback-Leibler divergence from its suffix
        reaches ``min_divergence`` nats per frequent successor (1 is Akaike's criterion), or if it
        is the suffix of a retained context. ``discount`` is subtracted from each frequent
        successor's count, and the remaining probability mass is spread over the other tokens by
        backing off to the suffix. Input rows are not deduplicated.
        """
        spark = docs.sparkSession
        texts = docs.select(sanitized_text().alias("text"))
        buckets = choose_bucket_count(spark, _count_text_bytes(docs))
        with short_lived_shuffles(spark), working_tables(
            spark, "suffix_tree"
        ) as materialize:
            vocabulary = count_keys(
                texts, lambda batch: _hash_tokens(batch["text"])[0], buckets
            )
            vocabulary = materialize_as_parquet(vocabulary, "vocabulary")
            total, distinct = vocabulary.agg(
                F.zeroifnull(F.sum("count")), F.count("*")
            ).first()

            root_columns = {
                "suffix": F.lit(None).cast("bigint"),
                "suffix_count": F.lit(total),
            }
            levels = [
                vocabulary.filter(F.col("count") >= min_count).withColumns(root_columns)
            ]
            for length in range(1, depth + 1):
                next_level = _extend_frequent_sequences(
                    texts, levels[-1], length, buckets, min_count
                )
                with next_level as ngram_counts:
                    levels.append(materialize(ngram_counts))

            gain_dfs = [vocabulary.withColumn("context_gain", F.lit(0.0)).limit(0)]
            states, state_counts = None, []
            for length in range(depth, 0, -1):
                # The root uses additive smoothing; every other state uses absolute discounting.
                count_offset, normalizer = -discount, F.col("suffix_count")
                if length == 1:
                    count_offset, normalizer = smoothing, F.lit(
                        total + smoothing * (distinct + 1)
                    )
                contexts = _aggregate_contexts(levels[length - 1], levels[length])
                significant = _select_significant_contexts(
                    contexts, states, min_divergence
                )
                states = materialize(
                    _compute_smoothed_weights(
                        significant, discount, count_offset, normalizer
                    )
                )
                state_counts.insert(0, states.count())
                gain_dfs.append(
                    _compute_gains(states, levels[length], discount, count_offset)
                )
            gains = materialize_as_parquet(
                reduce(DataFrame.unionByName, gain_dfs), "gains"
            )
        return cls(vocabulary, total, distinct, smoothing, gains, state_counts)

    def score(self, docs: DataFrame, broadcast_rows: int = 2**19) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        The scores are the log10 probabilities of the whole text under the root alone and under the
        full tree. A null or empty text has only the end-of-text token. Out-of-vocabulary words have
        a root count of 0, so a model fitted on an empty corpus scores every text 0. Rows with null
        or duplicate ids are scored normally, and other columns are ignored. As in ``fit``, ``docs``
        is evaluated several times and must be deterministic.

        Up to ``broadcast_rows`` weights of the most frequent n-grams are broadcast, so that hot
        keys cannot skew the join that looks up the rest. This setting does not affect the scores.
        """
        spark = docs.sparkSession
        max_length = len(self.states_by_length) + 1
        unigram_weights = self.vocabulary.withColumns(
            {
                "known": F.lit(1.0),
                "root_gain": F.log10(F.col("count") / self.smoothing + 1),
            }
        )
        weights = unigram_weights.unionByName(self.gains, allowMissingColumns=True)
        weights = weights.withColumns(
            {name: F.zeroifnull(name) for name in _WEIGHT_COLUMNS}
        )
        assigned_pass = F.pmod(
            F.xxhash64(F.col("text").cast("string")), _SCORING_PASSES
        )
        larger_side_bytes = max(
            _count_text_bytes(docs) // _SCORING_PASSES, self.train_tokens * _TOKEN_BYTES
        )
        # Fewer buckets let more of a text's weights be pre-aggregated before they are shuffled back.
        buckets = choose_bucket_count(spark, larger_side_bytes, MAX_BUCKET_BYTES)
        with short_lived_shuffles(spark), working_tables(
            spark, "tail_weights"
        ) as materialize_tail:
            head, tail = _split_head_and_tail(weights, broadcast_rows)
            packed_tail = materialize_tail(pack_table(tail, _WEIGHT_COLUMNS, buckets))
            broadcast_lookups = spark.sparkContext.broadcast(
                (head, BloomFilter.of(tail))
            )

            def score_batch(texts: pa.Array) -> list:
                return _compute_partial_scores(
                    texts, max_length, *broadcast_lookups.value
                )

            def run_scoring_pass(pass_index: int) -> DataFrame:
                pass_docs = docs.filter(assigned_pass == pass_index)
                partial = add_columns(
                    pass_docs,
                    sanitized_text(),
                    score_batch,
                    _PARTIAL_SCORES_SCHEMA,
                    keep=["doc_id"],
                )
                with working_tables(spark, "partial_scores") as materialize:
                    partial = materialize(
                        partial.withColumn("row", F.monotonically_increasing_id())
                    )
                    tail_sums = sum_weights(
                        partial, packed_tail, _WEIGHT_COLUMNS, buckets
                    )
                    return materialize_as_parquet(
                        self._completed(partial, tail_sums), "scores"
                    )

            try:
                return reduce(
                    DataFrame.union, map(run_scoring_pass, range(_SCORING_PASSES))
                )
            finally:
                broadcast_lookups.destroy()

    def _completed(self, partial: DataFrame, tail_sums: DataFrame) -> DataFrame:
        """Combine the head (broadcast) and tail weight sums into the final scores."""
        known, root_gain, context_gain = (
            F.col(f"head_{n}") + F.zeroifnull(n) for n in _WEIGHT_COLUMNS
        )
        smoothed_total = self.train_tokens + self.smoothing * (self.distinct_tokens + 1)
        base_score = (
            F.col("n_tokens") * math.log10(self.smoothing / smoothed_total) + root_gain
        )
        return partial.join(tail_sums, "row", "left").select(
            "doc_id",
            "n_tokens",
            known.cast("bigint").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + context_gain).alias("score"),
        )


def _count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(sanitized_text()))).first()[0] or 0


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text."""
    word_keys, lengths = compute_word_keys(texts)
    return np.insert(word_keys, np.cumsum(lengths), _END_OF_TEXT), lengths + 1


def _hash_sequences(tokens: np.ndarray, max_length: int) -> list[np.ndarray]:
    """For each length, hash the n-gram ending at every token, ignoring text boundaries."""
    keys = [tokens]
    while len(keys) < max_length:
        keys.append(hash_pairs(np.roll(keys[-1], 1), keys[-1]))
    return keys


@contextmanager
def _extend_frequent_sequences(
    texts: DataFrame, shorter: DataFrame, length: int, buckets: int, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent n-grams of ``length + 1`` tokens; evaluate them inside the ``with`` block.

    ``context`` is the key of the n-gram without its last token, and ``suffix`` without its first.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(shorter)
    )

    def generate_candidates(batch: pa.RecordBatch) -> np.ndarray:
        tokens, lengths = _hash_tokens(batch["text"])
        keys = _hash_sequences(tokens, length)[-1]
        maybe_frequent = broadcast_filter.value.passes(keys)
        in_bounds = enumerate_elements(lengths)[1] >= length
        positions = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, 1) & in_bounds
        )
        return np.column_stack([keys[positions - 1], keys[positions]])

    try:
        ngram_counts = count_pairs(texts, generate_candidates, buckets, min_count)
        suffixes = shorter.select("key", "count").toDF("suffix", "suffix_count")
        yield ngram_counts.toDF("key", "context", "suffix", "count").join(
            suffixes, "suffix"
        )
    finally:
        broadcast_filter.destroy()


def _aggregate_contexts(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    """Return the n-grams that have frequent successors, with aggregates over those successors."""
    successor_stats = longer.groupBy(F.col("context").alias("key")).agg(
        F.count("*").alias("successors"),
        F.sum("count").alias("listed"),
        F.sum("suffix_count").alias("suffix_listed"),
        F.sum(F.col("count") * F.log(F.col("count") / F.col("suffix_count"))).alias(
            "surprise"
        ),
    )
    return shorter.join(successor_stats, "key")


def _select_significant_contexts(
    contexts: DataFrame, longer_states: DataFrame | None, min_divergence: float
) -> DataFrame:
    """Select the contexts that become states. The test pools rare successors into one outcome."""
    count = F.col("count")
    suffix_count = F.col("suffix_count")
    rare_count = count - F.col("listed")
    suffix_rare_count = suffix_count - F.col("suffix_listed")
    rare_term = F.when(
        rare_count > 0, rare_count * F.log(rare_count / suffix_rare_count)
    ).otherwise(0.0)
    divergence = F.col("surprise") + rare_term - count * F.log(count / suffix_count)
    is_significant = divergence >= min_divergence * F.col("successors")
    if longer_states is None:
        return contexts.filter(is_significant)
    child_counts = longer_states.groupBy(F.col("suffix").alias("key")).agg(
        F.count("*").alias("longer")
    )
    return contexts.join(child_counts, "key", "left").filter(
        is_significant | F.col("longer").isNotNull()
    )


def _compute_smoothed_weights(
    states: DataFrame, discount: float, count_offset: float, normalizer: Column
) -> DataFrame:
    """Compute log weights, given suffix probabilities of ``(count + count_offset) / normalizer``."""
    backoff_mass = 1 - (F.col("listed") - discount * F.col("successors")) / F.col(
        "count"
    )
    suffix_backoff_mass = (
        1 - (F.col("suffix_listed") + count_offset * F.col("successors")) / normalizer
    )
    return states.select(
        "key",
        "suffix",
        "count",
        F.log10(backoff_mass / suffix_backoff_mass).alias("backoff"),
        F.log10(normalizer / F.col("count")).alias("scale"),
    )


def _compute_gains(
    states: DataFrame, longer: DataFrame, discount: float, count_offset: float
) -> DataFrame:
    """Compute the per-occurrence score gain of each state and each (state, frequent successor) pair."""
    shifts = states.select("key", F.col("scale") - F.col("backoff")).toDF(
        "context", "shift"
    )
    gain = F.log10(
        (F.col("count") - discount) / (F.col("suffix_count") + count_offset)
    ) + F.col("shift")
    successor_gains = longer.join(shifts, "context").select(
        "key", "count", gain.alias("context_gain")
    )
    return successor_gains.union(states.select("key", "count", "backoff"))


def _split_head_and_tail(
    weights: DataFrame, max_head_rows: int
) -> tuple[LocalWeights, DataFrame]:
    """Collect up to ``max_head_rows`` highest-count rows (head); the rest stay in Spark (tail)."""
    cumulative_rows, in_head = 0, F.lit(True)
    # Safe to collect: the number of distinct counts grows only with the square root of corpus size.
    for count, n_rows in sorted(
        weights.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_head_rows:
            in_head = F.col("count") > count
            break
    head = weights.filter(in_head).select("key", *_WEIGHT_COLUMNS).toArrow()
    keys, *columns = (column.to_numpy() for column in head.columns)
    return LocalWeights(keys.view(np.uint64), columns), weights.filter(~in_head)


def _compute_partial_scores(
    texts: pa.Array, max_length: int, head: LocalWeights, tail_filter: BloomFilter
) -> list:
    """Return each text's token count, head weight sums and candidate keys for the tail lookup.

    The suffix of a stored n-gram is also stored, and is at least as frequent. The lookup at each
    token therefore switches to the tail on its first head miss and stops on its first tail miss.
    """
    tokens, lengths = _hash_tokens(texts)
    text_indices, positions = enumerate_elements(lengths)
    keys_by_length = _hash_sequences(tokens, max_length)
    sums = np.zeros((len(_WEIGHT_COLUMNS), len(lengths)))
    needs_lookup = np.zeros((len(tokens), max_length), bool)
    in_head, in_tail = np.arange(len(tokens)), np.arange(0)
    for context_length, keys in enumerate(keys_by_length):
        in_head, in_tail = (
            ends[positions[ends] >= context_length] for ends in (in_head, in_tail)
        )
        is_hit, level_sums = head.sums(
            keys[in_head], text_indices[in_head], len(lengths)
        )
        sums += level_sums
        in_head, in_tail = in_head[is_hit], np.append(in_tail, in_head[~is_hit])
        in_tail = in_tail[tail_filter.passes(keys[in_tail])]
        needs_lookup[in_tail, context_length] = True
    lookup_indices = np.flatnonzero(needs_lookup)
    offsets = np.searchsorted(lookup_indices, lengths_to_offsets(lengths) * max_length)
    return [
        lengths,
        *sums,
        to_binary_array(np.column_stack(keys_by_length).take(lookup_indices), offsets),
    ]
