"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so each batch is reduced to one delta per key and added to the previous totals
without recounting the corpus. ``insert_deltas``, ``deleted`` and ``update_deltas`` convert rows
with the ``KEYS`` and ``n_tokens`` into deltas, which can be unioned into one batch. Null keys are
grouped normally, null counts are treated as 0, other columns are ignored, and rows are not
deduplicated.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.byte_pairs import BytePairCodec
from featurelab.runtime.bounded import create_local_df
from featurelab.runtime.storage import list_names, move, read_json, write_json

KEYS = ("source", "lang", "tokenizer")
_TOTALS = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)


def count_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id``, the ``KEYS`` and ``n_tokens`` for each document."""
    counts = codec.count(docs, keep=["doc_id", "source", "lang"])
    return counts.withColumn("tokenizer", F.lit(codec.name))


def insert_deltas(counts: DataFrame) -> DataFrame:
    return _build_deltas(counts, 1, F.zeroifnull("n_tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents. Rows must have their last recorded keys and counts."""
    return _build_deltas(counts, -1, -F.zeroifnull("n_tokens"))


def update_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for counts that changed from ``old_tokens`` to ``n_tokens`` under the same keys."""
    return _build_deltas(
        counts, 0, F.zeroifnull("n_tokens") - F.zeroifnull("old_tokens")
    )


@dataclass(frozen=True)
class TokenRollup:
    """Versioned totals stored in ``folder``. Supports a single writer and concurrent readers.

    Each batch writes a new snapshot, which becomes visible when its commit file is renamed into
    ``commits``. A batch that fails before the rename does not affect any result.
    """

    spark: SparkSession
    folder: str

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return list(self._records())

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch idempotently. Return False if ``batch_id`` was already committed.

        This can be passed directly to a stream's ``foreachBatch``.
        """
        batch_id = str(batch_id)
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        snapshot_dir = f"totals/{uuid.uuid4().hex}"
        (
            self.totals()
            .unionByName(deltas.select(*KEYS, "documents", "tokens"))
            .groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter((F.col("documents") != 0) | (F.col("tokens") != 0))
            .write.parquet(f"{self.folder}/{snapshot_dir}")
        )
        staging_path = f"{self.folder}/{snapshot_dir}/_commit"
        write_json(
            self.spark, staging_path, {"batch_id": batch_id, "totals": snapshot_dir}
        )
        commit_name = f"{len(committed_ids):012d}-{quote(batch_id, safe='')}"
        move(self.spark, staging_path, f"{self.folder}/commits/{commit_name}")
        return True

    def totals(self, after_batch: str | int | None = None) -> DataFrame:
        """Return ``documents`` and ``tokens`` per key as of ``after_batch`` (default: the latest).

        Keys whose totals are both 0 are omitted. The result is empty before the first commit.
        """
        commit_paths = self._records()
        if after_batch is None and not commit_paths:
            return create_local_df(self.spark, [], _TOTALS)
        commit_path = commit_paths[
            list(commit_paths)[-1] if after_batch is None else str(after_batch)
        ]
        snapshot_dir = read_json(self.spark, commit_path)["totals"]
        return self.spark.read.schema(_TOTALS).parquet(f"{self.folder}/{snapshot_dir}")

    def _records(self) -> dict[str, str]:
        commits_dir = f"{self.folder}/commits"
        names = list_names(self.spark, commits_dir)
        return {
            unquote(name.partition("-")[2]): f"{commits_dir}/{name}" for name in names
        }


def _build_deltas(counts: DataFrame, documents: int, tokens: Column) -> DataFrame:
    return counts.select(
        *(F.col(key).cast("string") for key in KEYS),
        F.lit(documents).cast("bigint").alias("documents"),
        tokens.cast("bigint").alias("tokens"),
    )
