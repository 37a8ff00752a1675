"""Read and write a corpus as a directory of plain UTF-8 files with one text per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.lookup import LookupTable
from featurelab.operators.ordering import Ordering
from featurelab.runtime.storage import checkpoint

# Spark pads part file numbers to five digits, so names sort out of order beyond this limit.
MAX_FILES = 100_000

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_ROW_IDS_PER_TASK = 2**33


def write_corpus(
    df: DataFrame,
    path: str,
    key_col: str,
    text_col: str = "text",
    files: int | None = None,
) -> None:
    """Write non-null texts sorted by key, range-partitioned so file names follow the same order.

    Carriage returns and line feeds within a text are replaced with spaces.
    """
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = F.translate(text_col, "\r\n", "  ")
    # Readers strip a file's leading BOM, so add an extra one if its first text starts with a BOM.
    is_first_row = F.col("_row_id") % _ROW_IDS_PER_TASK == 0
    extra_bom = F.when(
        is_first_row & F.col(text_col).startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    (
        df.filter(F.col(text_col).isNotNull())
        .repartitionByRange(min(files, MAX_FILES), key_col)
        .sortWithinPartitions(key_col)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .select(F.concat_ws("", extra_bom, line))
        .write.text(path)
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``text``, with a contiguous ``row_index`` ordered by file name and position.

    Each task reads a file block sequentially and assigns consecutive line IDs, so only the block
    metadata needs sorting. The texts themselves are never sorted.
    """
    file_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines = checkpoint(
        spark.read.text(path).select(
            file_path.alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("text"),
        )
    )
    block_keys = ["file", "block"]
    block_stats = checkpoint(
        lines.groupBy(*block_keys).agg(
            F.count("*").alias("lines"), F.min("line_id").alias("first_id")
        )
    )
    offsets = (
        Ordering(block_stats, block_keys, weight="lines")
        .number()
        .select(*block_keys, (F.col("row_index") - F.col("first_id")).alias("shift"))
    )
    return (
        LookupTable.compute(offsets, block_keys)
        .attach(lines, "shift")
        .select((F.col("line_id") + F.col("shift")).alias("row_index"), "text")
    )
