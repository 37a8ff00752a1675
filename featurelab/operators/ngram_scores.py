"""Score texts using a table of unigram and bigram weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.scores import sigmoid
from featurelab.functions.text import SEQUENCE_LENGTH, sum_ngram_weights
from featurelab.operators.lookup import LookupTable


def score_ngrams(
    df: DataFrame,
    key_columns: Sequence[str],
    tokens: Column,
    weights: LookupTable,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return ``key_columns``, ``score``, ``probability`` and ``prediction`` for each text.

    ``key_columns`` must uniquely identify a row. Each text is truncated to ``max_length`` tokens.
    The score is the sum of the ``weight`` of its unigrams and bigrams, looked up by ``gram``.
    A positive score predicts class 1.

    Broadcast weights are looked up without a shuffle; larger tables are joined on ``gram``.
    """
    inputs = df.select(*key_columns, F.slice(tokens, 1, max_length).alias("_seen"))
    if weights.is_broadcast:
        table = weights.table.select("gram", "weight").toArrow()
        weight_sum = sum_ngram_weights(
            F.col("_seen"), *(column.combine_chunks() for column in table.columns)
        )
        scored = inputs.select(*key_columns, weight_sum.alias("score"))
    else:
        ngrams = inputs.select(
            *key_columns, _explode_ngrams(F.col("_seen")).alias("gram")
        )
        weighted = weights.attach(ngrams, "weight")
        scored = weighted.groupBy(*key_columns).agg(
            F.zeroifnull(F.sum("weight")).alias("score")
        )
    score = F.col("score")
    return scored.withColumns(
        {"probability": sigmoid(score), "prediction": (score > 0).cast("int")}
    )


def _explode_ngrams(tokens: Column) -> Column:
    bigrams = F.transform(
        F.slice(tokens, 2, F.size(tokens)),
        lambda next_token, i: F.concat(tokens[i], F.lit(" "), next_token),
    )
    return F.explode_outer(F.concat(tokens, bigrams))
