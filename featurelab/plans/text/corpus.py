"""Shared inputs for the text jobs: tokenized texts, vocabulary and dataset splits."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.text import tokenize
from featurelab.operators.noise import TextNoise
from featurelab.operators.splits import OrderedSplit
from featurelab.operators.vocabulary import Vocabulary, count_tokens_and_lengths
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.tables import read_table, spread

KEY = "text_id"
DOCUMENT_KEY = "doc_id"
VOCABULARY_SIZE = 5_000


def text_tokens() -> Column:
    return tokenize(F.col("text"))


def is_labelled() -> Column:
    return F.col("label").isin(0, 1)


def with_tokens(df: DataFrame, key: str = KEY) -> DataFrame:
    return spread(df, key).withColumn("tokens", text_tokens())


def fit_vocabulary(
    df: DataFrame, key: str = KEY, size: int = VOCABULARY_SIZE
) -> Vocabulary:
    return Vocabulary.fit(spread(df, key), key, text_tokens(), size)


def fit_vocabulary_with_length_stats(
    df: DataFrame, key: str = KEY
) -> tuple[Vocabulary, dict[str, Any]]:
    """Fit a vocabulary and compute text length statistics in a single tokenization pass."""
    token_counts, length_counts = count_tokens_and_lengths(
        spread(df, key), key, text_tokens()
    )
    return (
        Vocabulary.from_counts(token_counts, VOCABULARY_SIZE),
        summarize_lengths(length_counts).first().asDict(),
    )


def summarize_lengths(length_counts: DataFrame) -> DataFrame:
    """Aggregate the ``texts`` counts per ``length`` into one row of summary statistics."""
    total_texts = F.sum("texts")
    total_tokens = F.sum(F.col("length") * F.col("texts"))
    return length_counts.agg(
        F.zeroifnull(total_texts).alias("texts"),
        F.zeroifnull(total_tokens).alias("total_tokens"),
        (total_tokens / total_texts).alias("mean_tokens"),
        F.min("length").alias("min_tokens"),
        F.max("length").alias("max_tokens"),
    )


def read_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentences")


@dataclass(frozen=True)
class SplitCorpus:
    """Sentences, their train/val/test split, and a vocabulary fit on all texts without labels."""

    sentences: DataFrame
    split: OrderedSplit
    vocabulary: Vocabulary

    @classmethod
    def of(cls, sentences: DataFrame) -> SplitCorpus:
        split, vocabulary = run_in_parallel(
            sentences.sparkSession,
            lambda: OrderedSplit.fit(sentences, KEY),
            lambda: fit_vocabulary(sentences),
        )
        return cls(sentences, split, vocabulary)

    def texts(self, *splits: str) -> DataFrame:
        """Return the sentences in the given splits, with ``split`` and ``tokens`` columns."""
        return with_tokens(self.split.rows(self.sentences, *splits))

    def labelled(self, *splits: str) -> DataFrame:
        """Return ``texts`` for the given splits, filtered to rows labelled 0 or 1."""
        return self.texts(*splits).filter(is_labelled())

    def noise(self, seed: int) -> TextNoise:
        return TextNoise(KEY, self.vocabulary.words, seed)
