"""Jobs that run the corpus operators on a directory's ``documents`` and ``embeddings`` tables.

Each job reports on every row, with digests in place of long values, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED
from featurelab.llm import mixing
from featurelab.llm.byte_pairs import BytePairCodec
from featurelab.llm.expressions import held_out, word_count
from featurelab.llm.fingerprints import MinHasher, to_hex
from featurelab.llm.jaccard_join import near_duplicates
from featurelab.llm.language_id import LanguageFilters
from featurelab.llm.nearest_neighbours import quantize, top_inner_products
from featurelab.llm.prefix_signatures import PrefixScheme
from featurelab.llm.secret_scan import BASE_RULES, find_secrets
from featurelab.llm.sharding import shuffle_into_shards
from featurelab.llm.suffix_tree import SuffixTree
from featurelab.llm.token_rollup import TokenRollup, count_tokens, insert_deltas
from featurelab.runtime.storage import materialize_as_parquet
from featurelab.sources.tables import spread

__all__ = [
    "add_token_totals",
    "encode_documents",
    "fingerprint_documents",
    "group_near_duplicates",
    "identify_languages",
    "mix_sources",
    "nearest_embeddings",
    "scan_for_secrets",
    "score_documents",
    "shard_documents",
]

# Default mix: weights are assigned to sources round-robin; the budget is relative to corpus size.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2.0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table, partitioned across the available cores."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def build_default_mix_plan(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Build a mix plan for ``docs`` with the default source weights, budget and repeat limit."""
    weighted = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(docs, size), MIX_WEIGHTS
    )
    return mixing.plan_mix(weighted, MIX_BUDGET, MIX_MAX_REPEATS)


def identify_languages(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predict each document's language, training on labelled documents with one fold held out."""
    docs = read_documents(spark, data_dir)
    predictions = LanguageFilters.fit(docs.filter(~held_out(folds))).predict(docs)
    return predictions.select(
        "doc_id", held_out(folds).alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    percent: int = 80,
    width: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    docs = read_documents(spark, data_dir)
    return near_duplicates(
        docs, PrefixScheme(percent), width, count_links=count_links
    ).documents


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint per document for similarity estimation."""
    fingerprint = to_hex(MinHasher().fingerprint(F.col("text")))
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def score_documents(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Score each document's predictability under a corpus model trained with one fold held out."""
    docs = read_documents(spark, data_dir)
    tree = SuffixTree.fit(docs.filter(~held_out(folds)))
    return tree.score(docs).select(
        "doc_id",
        held_out(folds).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def mix_sources(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Report how many words each document contributes to the default source mix."""
    size = word_count(F.col("text")).alias("size")
    doc_sizes = materialize_as_parquet(
        read_documents(spark, data_dir).select("doc_id", "source", size), "sizes"
    )
    mixed = mixing.with_copy_counts(
        doc_sizes, build_default_mix_plan(doc_sizes, F.col("size")), seed
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def add_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    batch_id: str,
    tokenizer: str | None = None,
) -> DataFrame:
    """Idempotently add a document batch to the token totals in ``output_dir`` and return them."""
    rollup = TokenRollup(spark, output_dir)
    counts = count_tokens(
        read_documents(spark, data_dir), BytePairCodec(spark, tokenizer)
    )
    rollup.commit(insert_deltas(counts), batch_id)
    return rollup.totals()


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return the shard manifest.

    Adding a shard reassigns all rows, so ``grown_shard`` is always null.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(docs, shards, seed=seed).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 50, k: int = 5
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each id divisible by ``query_stride``."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    round_tripped = BytePairCodec(spark, tokenizer).round_trip(
        read_documents(spark, data_dir), ["doc_id"]
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suspected credential spans in each document, with match counts per base rule."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
