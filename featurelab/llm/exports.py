"""Jobs that write a transformed corpus, its shards or its token ids to an output directory.

A transformed corpus is written as ``documents.parquet``, so one job's output directory can be the
next job's data directory. Outputs are published only once complete and never overwrite an input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.functions.draws import DEFAULT_SEED
from featurelab.llm import mixing
from featurelab.llm.byte_pairs import BytePairCodec
from featurelab.llm.jobs import MIX_BUDGET, MIX_MAX_REPEATS, read_documents
from featurelab.llm.secret_scan import redact_documents
from featurelab.llm.sharding import shuffle_into_shards, write_shards
from featurelab.sources.output import OutputFolder

__all__ = ["export_mix", "export_redacted", "export_shards", "export_token_ids"]

_DOCUMENTS_FILE = "documents.parquet"


def export_redacted(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the corpus with suspected credentials redacted."""
    redacted = redact_documents(read_documents(spark, data_dir))
    return _get_output_folder(spark, data_dir, output_dir).table(
        _DOCUMENTS_FILE, redacted
    )


def export_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    weights_csv: str,
    budget: float = MIX_BUDGET,
    max_repeats: float = MIX_MAX_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write the corpus resampled to the weights in a CSV file with the header ``source,weight``.

    An empty name matches the null source, weights for duplicate names are summed, and unlisted
    sources are excluded. Each source's target and sampling rate are also written to ``plan``.
    """
    output = _get_output_folder(spark, data_dir, output_dir, weights_csv)
    docs = read_documents(spark, data_dir)
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    raw_weights = strict_reader.csv(weights_csv, "source string, weight double")
    weights = raw_weights.groupBy("source").sum("weight").toDF("listed", "weight")
    sizes = mixing.compute_source_sizes(docs)
    weighted = sizes.join(
        weights, sizes["source"].eqNullSafe(weights["listed"]), "left"
    )
    plan = mixing.plan_mix(weighted, budget, max_repeats)
    mixed = output.table(_DOCUMENTS_FILE, mixing.mix(docs, plan, seed))
    output.table("plan", plan)
    return mixed


def export_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    shards: int = 16,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Shuffle the documents into ``shards/shard=N`` partitions with equal row counts."""
    output = _get_output_folder(spark, data_dir, output_dir)
    sharded = shuffle_into_shards(
        spark.read.parquet(f"{data_dir}/{_DOCUMENTS_FILE}"), shards, seed
    )
    with output.replacing("shards") as staging_path:
        write_shards(sharded, staging_path)
    return spark.read.schema(sharded.schema).parquet(output.path("shards"))


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write the ``token_ids`` table: every document with ``text`` replaced by its token ``ids``."""
    docs = read_documents(spark, data_dir)
    encoded = BytePairCodec(spark, tokenizer).encode(
        docs, keep=docs.drop("text").columns
    )
    return _get_output_folder(spark, data_dir, output_dir).table("token_ids", encoded)


def _get_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str, *inputs: str
) -> OutputFolder:
    return OutputFolder(spark, output_dir, [f"{data_dir}/{_DOCUMENTS_FILE}", *inputs])
