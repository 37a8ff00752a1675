"""Jobs that run inference with pretrained text models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED
from featurelab.models.embeddings import embed_tokens
from featurelab.models.model import StoredNetwork
from featurelab.models.networks import attention_network
from featurelab.models.text_classifier import TextClassifier
from featurelab.operators.lookup import LookupTable
from featurelab.operators.metrics import accuracy_and_f1, confusion_counts
from featurelab.operators.ngram_scores import score_ngrams
from featurelab.operators.noise import (
    CLEAN,
    COMPARISON_LEVEL,
    CONDITION_COLUMNS,
    SWEEP_LEVELS,
    NoiseCondition,
    TextNoise,
    build_noise_conditions,
)
from featurelab.operators.robustness import compare_with_clean
from featurelab.operators.vocabulary import Vocabulary
from featurelab.plans.text.corpus import (
    KEY,
    fit_vocabulary,
    is_labelled,
    read_sentences,
    text_tokens,
    with_tokens,
)
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import checkpoint
from featurelab.sources.tables import read_table, repartition_by_size

# Attention takes milliseconds per sentence, so file-sized partitions would leave cores idle.
_ATTENTION_TASK_BYTES = 2**21


def _load_ngram_weights(spark: SparkSession, data_dir: str) -> LookupTable:
    return LookupTable(read_table(spark, data_dir, "ngram_weights"), ["gram"])


def ngram_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sentence with the stored linear unigram and bigram model."""
    sentences = with_tokens(read_sentences(spark, data_dir))
    return score_ngrams(
        sentences, [KEY], F.col("tokens"), _load_ngram_weights(spark, data_dir)
    )


def _compute_ngram_confusion(
    spark: SparkSession, data_dir: str, conditions: Sequence[NoiseCondition], seed: int
) -> DataFrame:
    """Compute confusion counts and planned edit totals for all conditions in one scoring pass."""
    sentences = read_sentences(spark, data_dir)
    vocabulary, weights = run_in_parallel(
        spark,
        lambda: fit_vocabulary(sentences),
        lambda: _load_ngram_weights(spark, data_dir),
    )
    noise = TextNoise(KEY, vocabulary.words, seed)
    variants = noise.expand(
        with_tokens(sentences.filter(is_labelled())), conditions
    ).withColumn("planned_edits", noise.effective_edits(*map(F.col, CONDITION_COLUMNS)))
    passthrough_cols = [KEY, *CONDITION_COLUMNS, "label", "planned_edits"]
    scored_df = score_ngrams(variants, passthrough_cols, F.col("noisy_tokens"), weights)
    return confusion_counts(scored_df, CONDITION_COLUMNS, totals=["planned_edits"])


def stored_model_conditions(
    spark: SparkSession,
    data_dir: str,
    level: float = COMPARISON_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate the stored linear model on clean and noisy texts, flagging the most harmful noise."""
    conditions = [NoiseCondition(CLEAN), *build_noise_conditions(level)]
    results = accuracy_and_f1(
        _compute_ngram_confusion(spark, data_dir, conditions, seed), CONDITION_COLUMNS
    )
    return (
        compare_with_clean(results, level=level)
        .filter(F.col("noise_type") != CLEAN)
        .select(
            "noise_type",
            F.col("samples").alias("texts"),
            "clean_accuracy",
            "clean_f1",
            "accuracy",
            "weighted_f1",
            "drop_pct",
            (F.col("most_harmful") == F.col("noise_type")).alias("most_harmful"),
        )
    )


def stored_model_noise_sweep(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the stored linear model's accuracy and F1 for each noise type at levels up to 0.5."""
    confusion = checkpoint(
        _compute_ngram_confusion(
            spark, data_dir, build_noise_conditions(*SWEEP_LEVELS), seed
        )
    )
    totals = confusion.groupBy(*CONDITION_COLUMNS).agg(
        F.sum("rows").alias("texts"), F.sum("planned_edits").alias("planned_edits")
    )
    return totals.join(
        accuracy_and_f1(confusion, CONDITION_COLUMNS), list(CONDITION_COLUMNS)
    ).drop("samples")


def _load_attention_inputs(
    sentences: DataFrame, data_dir: str
) -> tuple[StoredNetwork, Vocabulary]:
    spark = sentences.sparkSession
    stored_network, vocabulary = run_in_parallel(
        spark,
        lambda: StoredNetwork(
            read_table(spark, data_dir, "network_weights"), "transformer"
        ),
        lambda: fit_vocabulary(sentences),
    )
    num_embeddings = stored_network.layer("embedding").units
    if num_embeddings < len(vocabulary):
        raise ValueError(
            f"only {num_embeddings} of the {len(vocabulary)} token ids have a stored vector"
        )
    return stored_network, vocabulary


def embed_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each model input token's stored embedding, scale it and add positional encoding."""
    sentences = read_sentences(spark, data_dir)
    stored_network, vocabulary = _load_attention_inputs(sentences, data_dir)
    embeddings, _ = stored_network.fetch("embedding")["embedding"]
    sequences = with_tokens(sentences).withColumn(
        "token_ids", vocabulary.encode(F.col("tokens"))
    )
    return embed_tokens(sequences, KEY, embeddings)


def transformer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every sentence with the stored three-block attention network."""
    sentences = read_sentences(spark, data_dir)
    stored_network, vocabulary = _load_attention_inputs(sentences, data_dir)
    model = stored_network.load(
        attention_network(stored_network.layer("embedding").units)
    )
    tokenized_df = repartition_by_size(
        sentences, KEY, _ATTENTION_TASK_BYTES
    ).withColumn("tokens", text_tokens())
    scored_df = TextClassifier(vocabulary, model).classify(tokenized_df)
    return scored_df.select(KEY, "probabilities", "prediction")
