"""Jobs that tokenize a corpus, compute token statistics and build its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.text import SEQUENCE_LENGTH, count_unknown, token_count
from featurelab.operators.profiling import weighted_histograms
from featurelab.operators.splits import SPLITS, TRAIN, OrderedSplit
from featurelab.operators.vocabulary import count_tokens
from featurelab.operators.vocabulary_sketch import estimate_vocabulary
from featurelab.plans.text.corpus import (
    DOCUMENT_KEY,
    KEY,
    VOCABULARY_SIZE,
    fit_vocabulary,
    summarize_lengths,
    read_sentences,
    text_tokens,
    with_tokens,
)
from featurelab.runtime.storage import checkpoint
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table, spread


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each sentence and split it into word and punctuation tokens."""
    tokenized_df = with_tokens(read_sentences(spark, data_dir))
    return tokenized_df.select(KEY, "tokens", F.size("tokens").alias("token_count"))


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and first occurrence of each token in the sentences."""
    counts = count_tokens(
        spread(read_sentences(spark, data_dir), KEY), KEY, text_tokens()
    )
    return counts.withColumnRenamed("first_key", "first_text_id")


def _count_texts_by_length(df: DataFrame) -> DataFrame:
    length = token_count(F.col("text")).alias("length")
    return spread(df, KEY).groupBy(length).agg(F.count("*").alias("texts"))


def token_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max tokens per sentence, to help choose a sequence length."""
    return summarize_lengths(_count_texts_by_length(read_sentences(spark, data_dir)))


def token_length_histogram(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Build an equal-width histogram of sentence lengths in tokens."""
    length_counts = (
        _count_texts_by_length(read_sentences(spark, data_dir))
        .toDF("value", "row_count")
        .withColumn("column_name", F.lit("length"))
    )
    histogram = weighted_histograms(checkpoint(length_counts), bins)
    return histogram.drop("column_name").withColumnRenamed("row_count", "texts")


def vocabulary_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Assign ids to the most frequent tokens, after the reserved padding and unknown ids.

    Writes ``token_to_id`` and ``id_to_token``.
    """
    output = OutputFolder.for_job(spark, output_dir, "vocabulary_build")
    lookup_tables = fit_vocabulary(read_sentences(spark, data_dir), size=size).to_maps(
        spark
    )
    output.tables(lookup_tables)
    return lookup_tables["id_to_token"]


def vocabulary_approx(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Estimate the most frequent tokens and the distinct token count across the documents."""
    documents = spread(read_table(spark, data_dir, "documents"), DOCUMENT_KEY)
    return estimate_vocabulary(documents, text_tokens(), size)


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    size: int = VOCABULARY_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Measure unknown tokens, truncation and padding per split, using the training vocabulary."""
    sentences = read_sentences(spark, data_dir)
    split = OrderedSplit.fit(sentences, KEY)
    vocabulary = fit_vocabulary(split.rows(sentences, TRAIN), size=size)
    num_tokens = F.col("token_count")
    return (
        with_tokens(split.rows(sentences, *SPLITS))
        .select(
            "split",
            F.size("tokens").alias("token_count"),
            count_unknown(F.col("tokens"), vocabulary.words).alias("unknown"),
        )
        .groupBy("split")
        .agg(
            F.count("*").alias("texts"),
            F.sum(num_tokens).alias("total_tokens"),
            F.sum("unknown").alias("unknown_tokens"),
            F.try_divide(F.sum("unknown"), F.sum(num_tokens)).alias("unknown_rate"),
            F.count_if(num_tokens > length).alias("truncated_texts"),
            F.sum(F.greatest(length - num_tokens, F.lit(0))).alias("padding_slots"),
        )
    )
