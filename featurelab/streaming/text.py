"""Streaming job that incrementally builds a vocabulary from incoming text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators.vocabulary import (
    Vocabulary,
    merge_token_counts,
    token_occurrences,
)
from featurelab.plans.text.corpus import KEY, VOCABULARY_SIZE, text_tokens
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import stream_table
from featurelab.streaming.sinks import MergeSpec, UpsertTable, process_available_batches


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Upsert counts from new sentences into ``token_counts`` and write the ``vocabulary`` table.

    Exact counts are stored for all tokens, so an initially rare token can enter the vocabulary later.
    """
    output = OutputFolder.for_job(spark, output_dir, "stream_vocabulary")
    sentences = stream_table(
        spark, data_dir, "sentences", files_per_batch, spread_by=KEY
    )
    occurrences = token_occurrences(sentences, KEY, text_tokens())
    merge_spec = MergeSpec(
        ["token"], ["first_key", "first_position"], summed=["freq"], first_wins=True
    )
    counts_table = UpsertTable(output, "token_counts", occurrences.schema, merge_spec)
    process_available_batches(
        occurrences,
        output,
        lambda batch_df, batch_id: counts_table.upsert(
            merge_token_counts(batch_df), batch_id
        ),
    )
    return output.table(
        "vocabulary", Vocabulary.from_counts(counts_table.read(), size).to_table(spark)
    )
