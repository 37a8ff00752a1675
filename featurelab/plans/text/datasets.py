"""Jobs that prepare texts as model input: token id sequences, splits, batches and epochs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, random_label
from featurelab.functions.text import PAD_ID, SEQUENCE_LENGTH, SPECIAL_TOKENS
from featurelab.operators.columns import with_computed_once
from featurelab.operators.ordering import Ordering
from featurelab.operators.splits import (
    TRAIN,
    OrderedSplit,
    assign_batches,
    batch_number,
    repeat_rows,
    shuffle_rows,
    split_by_row_index,
    split_sizes,
)
from featurelab.operators.vocabulary import DEFAULT_VOCABULARY_SIZE, Vocabulary
from featurelab.plans.text.corpus import (
    DOCUMENT_KEY,
    KEY,
    fit_vocabulary,
    read_sentences,
    text_tokens,
    fit_vocabulary_with_length_stats,
    with_tokens,
)
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.corpus_files import read_corpus
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table, spread

BATCH_SIZE = 32


def text_dataset_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build batched train, val and test splits of fixed-length token id sequences.

    Writes ``vocabulary`` and ``samples`` (partitioned by split), and reports the split sizes.
    """
    output = OutputFolder.for_job(spark, output_dir, "text_dataset_build")
    sentences = read_sentences(spark, data_dir)
    ordering, vocabulary = run_in_parallel(
        spark, lambda: Ordering(sentences, [KEY]), lambda: fit_vocabulary(sentences)
    )
    samples = _samples(ordering.number(), ordering.row_count, vocabulary, batch_size)
    samples = samples.select(KEY, "split", "batch_no", "token_ids", "label")
    return _write_dataset(output, samples, vocabulary, ordering.row_count)


def text_files_to_dataset(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Build encoded train, val and test splits from a directory of files with one text per line.

    Files are ordered by name. Writes ``vocabulary`` and ``samples`` (partitioned by split), and
    reports the vocabulary size, split sizes and text length statistics.
    """
    output = OutputFolder.for_job(
        spark, output_dir, "text_files_to_dataset", corpus_dir
    )
    lines = read_corpus(spark, corpus_dir)
    vocabulary, length_stats = fit_vocabulary_with_length_stats(lines, "row_index")
    output.report("text_lengths", [length_stats])
    samples = _samples(lines, length_stats["texts"], vocabulary, batch_size).select(
        "row_index",
        "split",
        "batch_no",
        F.size("tokens").alias("token_count"),
        "token_ids",
    )
    return _write_dataset(output, samples, vocabulary, length_stats["texts"])


def _samples(
    indexed_df: DataFrame, row_count: int, vocabulary: Vocabulary, batch_size: int
) -> DataFrame:
    return (
        split_by_row_index(indexed_df, row_count)
        .withColumn("tokens", text_tokens())
        .withColumn("batch_no", batch_number(F.col("split_index"), batch_size))
        .withColumn("token_ids", vocabulary.encode(F.col("tokens")))
    )


def _write_dataset(
    output: OutputFolder, samples: DataFrame, vocabulary: Vocabulary, row_count: int
) -> DataFrame:
    saved_samples, _ = run_in_parallel(
        output.spark,
        lambda: output.table("samples", samples, partition_by=["split"]),
        lambda: output.table("vocabulary", vocabulary.to_table(output.spark)),
    )
    output.report("vocabulary_size", len(vocabulary))
    output.report("split_sizes", split_sizes(row_count))
    return saved_samples


def document_sequences(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULT_VOCABULARY_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Encode documents as fixed-length sequences, fitting the vocabulary on untruncated text."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = fit_vocabulary(documents, DOCUMENT_KEY, size)
    return with_tokens(documents, DOCUMENT_KEY).select(
        DOCUMENT_KEY,
        vocabulary.encode(F.col("tokens"), length).alias("token_ids"),
        F.size("tokens").alias("token_count"),
    )


def decode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each sentence and decode the ids back to tokens, to inspect the model input."""
    sentences = read_sentences(spark, data_dir)
    vocabulary = fit_vocabulary(sentences)
    unpadded_tokens = F.array_remove("decoded_tokens", SPECIAL_TOKENS[PAD_ID])
    return (
        with_tokens(sentences)
        .transform(with_computed_once, "token_ids", vocabulary.encode(F.col("tokens")))
        .select(KEY, "token_ids")
        .withColumn("decoded_tokens", vocabulary.decode(F.col("token_ids")))
        .withColumn("decoded_text", F.array_join(unpadded_tokens, " "))
    )


def corpus_repeat(spark: SparkSession, data_dir: str, copies: int = 100) -> DataFrame:
    """Concatenate copies of the corpus, assigning each row a deterministic index."""
    repeated_df = repeat_rows(read_sentences(spark, data_dir), KEY, copies)
    return repeated_df.select("row_index", "copy_no", KEY, "label")


def epoch_shuffle_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 15,
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle the training texts reproducibly for each epoch and assign them to batches."""
    sentences = read_sentences(spark, data_dir)
    split = OrderedSplit.fit(sentences, KEY)
    train_df = spread(split.rows(sentences, TRAIN).select(KEY), KEY)
    batches = assign_batches(
        shuffle_rows(train_df, KEY, epochs, seed, split.sizes[TRAIN]), batch_size
    )
    return batches.select("epoch", KEY, "row_index", "batch_no", "batch_rows")


def random_labels(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each sentence a random 0/1 label, independent of its content, as a chance baseline."""
    random_label_col = random_label(F.col(KEY), seed=seed).alias("random_label")
    return read_sentences(spark, data_dir).select(KEY, "label", random_label_col)
