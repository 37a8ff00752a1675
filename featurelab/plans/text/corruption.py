"""Jobs that apply reproducible noise to texts, for inspection and for building noisy datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, seeded_randint
from featurelab.functions.noise import (
    EDIT_COUNTS,
    MIN_TOKENS_TO_EDIT,
    delete_token,
    duplicate_token,
    replace_token,
)
from featurelab.operators.columns import with_computed_once
from featurelab.operators.noise import (
    CLEAN,
    COMPARISON_LEVEL,
    SYNTACTIC,
    NoiseCondition,
    TextNoise,
    build_noise_conditions,
    noisy_text,
)
from featurelab.operators.splits import TEST, TRAIN, VAL
from featurelab.plans.text.corpus import (
    DOCUMENT_KEY,
    KEY,
    SplitCorpus,
    fit_vocabulary,
    read_sentences,
    text_tokens,
    with_tokens,
)
from featurelab.runtime.bounded import nested_literal
from featurelab.runtime.session import limit_arrow_batches
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table, spread

DEFAULT_LEVEL = 0.1
EXAMPLE_LEVEL = 0.3


def single_token_edits(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare token replacement, deletion and duplication at one random position per sentence."""
    sentences = read_sentences(spark, data_dir)
    words = fit_vocabulary(sentences).words
    tokens = F.col("tokens")
    position = F.col("token_no")
    key = F.col(KEY)
    word_index = seeded_randint(max(len(words), 1), seed, "word", key)
    return (
        with_computed_once(spread(sentences, KEY), "tokens", text_tokens())
        .filter(F.size(tokens) >= MIN_TOKENS_TO_EDIT)
        .select(
            KEY,
            "tokens",
            seeded_randint(F.size(tokens), seed, "place", key).alias("token_no"),
            F.get(nested_literal(words, "array<string>"), word_index).alias("new_word"),
        )
        .withColumns(
            {
                "replaced": replace_token(tokens, position, F.col("new_word")),
                "deleted": delete_token(tokens, position),
                "duplicated": duplicate_token(tokens, position),
            }
        )
    )


def semantic_noise(
    spark: SparkSession,
    data_dir: str,
    level: float = DEFAULT_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Corrupt sentence content with random token replacements, deletions and duplications."""
    sentences = read_sentences(spark, data_dir)
    noise = TextNoise(KEY, fit_vocabulary(sentences).words, seed)
    edited_df = with_tokens(sentences).withColumn("edited", noise.semantic(level))
    return edited_df.select(
        KEY,
        F.size("tokens").alias("token_count"),
        noise.planned_edits(level).alias("planned_edits"),
        *(f"edited.{name}" for name in EDIT_COUNTS),
        F.array_join("edited.tokens", " ").alias("noisy_text"),
    )


def syntactic_noise(
    spark: SparkSession,
    data_dir: str,
    level: float = DEFAULT_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Corrupt sentence word order with random swaps."""
    noise = TextNoise(KEY, seed=seed)
    noise_type = F.lit(SYNTACTIC)
    return with_tokens(read_sentences(spark, data_dir)).select(
        KEY,
        F.size("tokens").alias("token_count"),
        noise.effective_edits(noise_type, level).alias("swaps"),
        noisy_text(F.col("text"), noise.syntactic(level), noise_type).alias(
            "noisy_text"
        ),
    )


def document_noise_examples(
    spark: SparkSession,
    data_dir: str,
    level: float = EXAMPLE_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each full document with its semantic and syntactic noise variants."""
    limit_arrow_batches(spark)
    documents = read_table(spark, data_dir, "documents")
    noise = TextNoise(DOCUMENT_KEY, fit_vocabulary(documents, DOCUMENT_KEY).words, seed)
    return with_tokens(documents, DOCUMENT_KEY).select(
        DOCUMENT_KEY,
        F.col("text").alias("original"),
        F.size("tokens").alias("token_count"),
        noise.planned_edits(level).alias("planned_edits"),
        F.array_join(noise.semantic(level)["tokens"], " ").alias("semantic_text"),
        noisy_text(F.col("text"), noise.syntactic(level), F.lit(SYNTACTIC)).alias(
            "syntactic_text"
        ),
    )


def noisy_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: float = COMPARISON_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write seven encoded datasets: three clean splits, plus train and test for each noise type."""
    output = OutputFolder.for_job(spark, output_dir, "noisy_datasets")
    corpus = SplitCorpus.of(read_sentences(spark, data_dir))
    noise_type = F.col("noise_type")
    tokens = F.col("noisy_tokens")
    noise = corpus.noise(seed)
    clean_conditions = [NoiseCondition(CLEAN)]
    variants = noise.expand(
        corpus.texts(TRAIN, TEST), clean_conditions + build_noise_conditions(level)
    )
    samples = variants.union(noise.expand(corpus.texts(VAL), clean_conditions)).select(
        KEY,
        "noise_type",
        "split",
        "label",
        noisy_text(F.col("text"), tokens, noise_type).alias("sample_text"),
        corpus.vocabulary.encode(tokens).alias("token_ids"),
    )
    return output.table("samples", samples, partition_by=["split", "noise_type"])
