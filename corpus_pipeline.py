"""Corpus pipeline: language filtering, deduplication, secret redaction, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages accept empty input, and all but the last preserve the input columns.
Input columns are nested in a ``row`` struct where they could collide with an operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.byte_pairs import BytePairCodec
from featurelab.llm.jaccard_join import near_duplicates
from featurelab.llm.jobs import read_documents, build_default_mix_plan
from featurelab.llm.language_id import UNDETERMINED, LanguageFilters
from featurelab.llm.mixing import mix
from featurelab.llm.secret_scan import redact_documents
from featurelab.operators.lookup import LookupTable
from featurelab.runtime.storage import materialize_as_parquet, working_tables
from featurelab.sources.tables import spread

# Minimum fraction of n-grams matching the top language; below this, the language is unknown.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the corpus's labeled languages.

    If the corpus has no language labels, only documents without letters are dropped.
    """
    filters = LanguageFilters.fit(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred = filters.identify(spark)
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= MIN_LANGUAGE_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ``doc_id``. Drop null ids."""
    components = near_duplicates(docs).documents
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    keyed = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    flagged = LookupTable(
        duplicates.select("doc_id", "component_id"), ["doc_id"]
    ).attach(keyed, "copy_of")
    deduped = flagged.filter(F.col("copy_of").isNull())
    if keyed.count() > components.count():
        # The extra shuffle of the text is only needed when doc_id is not unique.
        id_window = Window.partitionBy("doc_id").orderBy(F.sha2("row.text", 256))
        deduped = deduped.withColumn("repeat", F.row_number().over(id_window)).filter(
            F.col("repeat") == 1
        )
    return deduped.select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact suspected credentials without dropping any documents."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the default source weights."""
    return mix(docs, build_default_mix_plan(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and whether the encoding round-trips."""
    encoded = BytePairCodec(spark).round_trip(
        docs, keep=["doc_id", "lang", "source", "text"]
    )
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with working_tables(spark, "corpus_pipeline") as materialize:
        for _, stage in upstream_stages:
            docs = spread(materialize(stage(spark, docs, sf_dir)), "doc_id")
        return materialize_as_parquet(last_stage(spark, docs, sf_dir), last_name)
