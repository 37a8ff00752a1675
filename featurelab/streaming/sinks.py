"""Streaming Parquet sinks with exactly-once semantics per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.runtime.storage import exists, list_names, read_json, write_json
from featurelab.sources.output import OutputFolder

# State may exceed executor memory, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHECKPOINT_DIR = "checkpoint"
_INITIAL = 0
_METADATA_FILE = "_table.json"


def has_started(output: OutputFolder) -> bool:
    """Return whether the output directory contains a streaming checkpoint."""
    return exists(output.spark, output.path(_CHECKPOINT_DIR))


def process_available_batches(
    stream: DataFrame,
    output: OutputFolder,
    batch_handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each available micro-batch and its ID, then stop the query."""
    writer = (
        stream.writeStream.foreachBatch(batch_handler)
        .outputMode(mode)
        .option("checkpointLocation", output.path(_CHECKPOINT_DIR))
        .trigger(availableNow=True)
    )
    with _use_state_store_settings(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the block so writes to multiple tables do not recompute it."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, partitioned by micro-batch ID (``batch``)."""

    output: OutputFolder
    name: str
    schema: StructType

    def append(self, df: DataFrame, batch: int) -> None:
        self.output.table(f"{self.name}/batch={batch}", df)

    def read(self) -> DataFrame:
        spark = self.output.spark
        path = self.output.path(self.name)
        paths = [path] if exists(spark, path) else []
        return spark.read.schema(self.schema).parquet(*paths).select(*self.schema.names)


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows with the same ``keys`` into a single row.

    Columns in ``summed`` are aggregated by sum. The rest come from the row with the highest
    ``version``, or the lowest if ``first_wins`` is set.
    """

    keys: Sequence[str]
    version: Sequence[str]
    summed: Sequence[str] = ()
    first_wins: bool = False

    def __call__(self, df: DataFrame) -> DataFrame:
        payload = F.struct(
            *(name for name in df.columns if name not in (*self.keys, *self.summed))
        )
        selected_payload = (F.min_by if self.first_wins else F.max_by)(
            payload, F.struct(*self.version)
        )
        return (
            df.groupBy(*self.keys)
            .agg(
                selected_payload.alias("_winner"),
                *(F.sum(name).alias(name) for name in self.summed),
            )
            .select(*self.keys, *self.summed, "_winner.*")
            .select(*df.columns)
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, readable by path with ``read_upserted``.

    Each micro-batch writes its changes as a numbered part. Every second part compacts the last two
    batches, every fourth the last four, and so on, so after ``n`` batches a reader merges at most
    about ``log2(n)`` parts. Initial rows are never rewritten; upserts supersede them at read time.
    Each part stores the table metadata and the list of active parts as of its commit.
    """

    output: OutputFolder
    name: str
    schema: StructType
    merge: MergeSpec

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot unless it already exists. Expects one row per key."""
        if not self._has_initial_rows():
            self._write(_INITIAL, df)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a micro-batch. Batch IDs must be sequential from 0; the latest may be replayed."""
        parts_to_compact = sorted(
            set(_get_active_parts(batch)) - set(_get_active_parts(batch + 1))
        )
        self._write(batch + 1, self.merge(self._read(parts_to_compact).unionByName(df)))

    def read(self) -> DataFrame:
        latest_part = _get_latest_part(self.output.spark, self.output.path(self.name))
        parts = _get_active_parts(int(latest_part or _INITIAL))
        changed_df = (
            self.merge(self._read(parts)) if len(parts) > 1 else self._read(parts)
        )
        if not self._has_initial_rows():
            return changed_df
        unchanged_df = self._read([_INITIAL]).join(
            changed_df, list(self.merge.keys), "left_anti"
        )
        return changed_df.unionByName(unchanged_df)

    def _folder(self, part: int) -> str:
        return f"{self.name}/{part:012d}"

    def _has_initial_rows(self) -> bool:
        return exists(self.output.spark, self.output.path(self._folder(_INITIAL)))

    def _write(self, part: int, df: DataFrame) -> None:
        initial_parts = (
            [_INITIAL] if part == _INITIAL or self._has_initial_rows() else []
        )
        metadata = {
            "schema": self.schema.jsonValue(),
            "merge": asdict(self.merge),
            "live_parts": _get_active_parts(part) + initial_parts,
        }
        with self.output.replacing(self._folder(part)) as staging_dir:
            df.write.parquet(staging_dir)
            write_json(self.output.spark, f"{staging_dir}/{_METADATA_FILE}", metadata)

    def _read(self, parts: list[int]) -> DataFrame:
        paths = (self.output.path(self._folder(part)) for part in parts)
        return self.output.spark.read.schema(self.schema).parquet(*paths)


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current snapshot of the ``UpsertTable`` in ``table_dir``, with one row per key."""
    latest_part = _get_latest_part(spark, table_dir)
    if latest_part is None:
        raise FileNotFoundError(f"no stream has written to {table_dir}")
    metadata = read_json(spark, f"{table_dir}/{latest_part}/{_METADATA_FILE}")
    schema = StructType.fromJson(metadata["schema"])
    merge_spec = MergeSpec(**metadata["merge"])
    return UpsertTable(OutputFolder(spark, table_dir), ".", schema, merge_spec).read()


def _get_latest_part(spark: SparkSession, table_dir: str) -> str | None:
    return max(filter(str.isdigit, list_names(spark, table_dir)), default=None)


def _get_active_parts(num_batches: int) -> list[int]:
    """Return the active parts after ``num_batches`` batches, e.g. ``[13, 12, 8]`` for 13."""
    parts = []
    while num_batches:
        parts.append(num_batches)
        num_batches &= num_batches - 1
    return parts
