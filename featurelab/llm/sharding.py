"""Shuffle a table uniformly at random into shards of exact sizes (Gustedt, 2008).

Rows are partitioned into blocks, and each shard is a sequence of fixed-size cells. The number of
rows each block sends to each cell is sampled from the hypergeometric distribution implied by a
uniform permutation. Each block permutes its rows and distributes them by those counts, then each
cell permutes the rows it receives. Blocks are assigned by row hash rather than by input file, so
the result is deterministic across file layouts, clusters and retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import lengths_to_offsets
from featurelab.functions.draws import DEFAULT_SEED, seeded_randint, seeded_hash
from featurelab.llm.expressions import unique_column_name
from featurelab.operators.columns import named
from featurelab.runtime.bounded import collect_bounded, nested_literal
from featurelab.runtime.storage import materialize_as_parquet

# Past this limit, blocks and cells grow in size rather than number; Spark sorts them on disk.
MAX_BLOCKS = 2**16
# A block larger than this multiple of the expected size is skewed by duplicates of one row.
_CROWDED = 4


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = DEFAULT_SEED, block_rows: int = 1024
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row, with the larger shards first. Nulls and frequent values
    are distributed like any others. Duplicate rows are placed independently, and are salted across
    blocks if they would skew one. Existing ``shard`` and ``slot`` columns are overwritten, and
    empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows = df.count()
    num_blocks = min(num_rows // block_rows + 1, MAX_BLOCKS)
    cells_per_shard = -(-num_blocks // num_shards)
    cell_sizes = np.stack(
        [_split_evenly(n, cells_per_shard) for n in _split_evenly(num_rows, num_shards)]
    )
    slot_offsets = (np.cumsum(cell_sizes, axis=1) - cell_sizes).ravel().tolist()

    key, block, rank, cell = (
        unique_column_name(df, stem) for stem in ("key", "block", "rank", "cell")
    )
    df, block_id = df.withColumn(key, _content_hash(df)), seeded_randint(
        num_blocks, seed, "block", key
    )
    block_sizes = _count_rows_per_block(df, block_id, num_blocks)
    expected_size = max(num_rows // num_blocks, block_rows)
    skewed_blocks = np.flatnonzero(block_sizes > _CROWDED * expected_size).tolist()
    if skewed_blocks:
        num_tasks = int(block_sizes[skewed_blocks].sum()) // expected_size
        salted_df = _salt_duplicate_keys(
            df.filter(block_id.isin(skewed_blocks)), key, num_tasks
        )
        block_sizes[skewed_blocks] = 0
        block_sizes += _count_rows_per_block(salted_df, block_id, num_blocks)
        df = df.filter(~block_id.isin(skewed_blocks)).union(salted_df)

    block_window = Window.partitionBy(block).orderBy(seeded_hash(seed, "send", key))
    cell_window = Window.partitionBy(cell).orderBy(
        seeded_hash(seed, "keep", block, rank), block, rank
    )
    slot_offset = nested_literal(slot_offsets, "array<bigint>")[F.col(cell)]
    return (
        df.withColumn(block, block_id)
        .withColumn(rank, F.row_number().over(block_window) - 1)
        .withColumn(
            cell, _destination(block, rank, block_sizes, cell_sizes.ravel(), seed)
        )
        .withColumn("shard", F.floor(F.col(cell) / cells_per_shard).cast("int"))
        .withColumn("slot", slot_offset + F.row_number().over(cell_window) - 1)
        .drop(key, block, rank, cell)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_block_allocation(
    block: int, block_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``block`` sends to each cell.

    Cell capacity is split recursively between two halves of the blocks until only this block is
    left. Each split has its own seed, so all tasks agree on the allocation matrix without
    materializing it.
    """
    start = 0
    end = len(block_sizes)
    capacity = cell_sizes
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed % 2**64, start, end])
        left_capacity = _sample_hypergeometric(
            rng, capacity, block_sizes[start:middle].sum()
        )
        if block < middle:
            end, capacity = middle, left_capacity
        else:
            start, capacity = middle, capacity - left_capacity
    return capacity


def _sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample without NumPy's billion-item limit.

    Items are added or removed by equal-probability Bernoulli trials until the sample has
    ``sample_size`` items. No step favours any item, so every subset of that size is equally likely.
    """
    sample = np.zeros_like(counts)
    while deficit := sample_size - sample.sum():
        pool = counts - sample if deficit > 0 else sample
        sample = sample + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sample


def _content_hash(df: DataFrame) -> Column:
    """Hash the whole row, including nulls (which Spark's hash skips) and maps (which it rejects)."""
    values = [
        F.to_json(named(c)) if "map<" in dtype else named(c) for c, dtype in df.dtypes
    ]
    return F.xxhash64(*values, *map(F.isnull, values))


def _count_rows_per_block(df: DataFrame, block: Column, num_blocks: int) -> np.ndarray:
    sizes = np.zeros(num_blocks, np.int64)
    for row in collect_bounded(
        df.groupBy(block.alias("block")).count(), num_blocks, "blocks"
    ):
        sizes[row["block"]] = row["count"]
    return sizes


def _salt_duplicate_keys(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Salt ``key`` by hashing it with each row's index among its duplicates.

    Duplicates are counted before the shuffle and re-expanded after it, in chunks sized to the
    square root of their count, so no single task processes them all.
    """
    count_col, start_col, salt_col = (
        unique_column_name(df, stem) for stem in ("copies", "first", "copy")
    )
    counts_df = df.groupBy(*map(named, df.columns)).agg(F.count("*").alias(count_col))
    max_salt = F.col(count_col) - 1
    step = F.ceil(F.sqrt(count_col))
    return (
        materialize_as_parquet(counts_df, "repeated_rows")
        .withColumn(start_col, F.explode(F.sequence(F.lit(0), max_salt, step)))
        .repartition(tasks, key, start_col)
        .withColumn(
            salt_col,
            F.explode(
                F.sequence(start_col, F.least(F.col(start_col) + step - 1, max_salt))
            ),
        )
        .withColumn(key, F.xxhash64(key, salt_col))
        .drop(count_col, start_col, salt_col)
    )


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _destination(
    block: str, rank: str, block_sizes: np.ndarray, cell_sizes: np.ndarray, seed: int
) -> Column:
    def assign_cells(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def get_rank_offsets(block_id: int) -> np.ndarray:
            return lengths_to_offsets(
                sample_block_allocation(block_id, block_sizes, cell_sizes, seed)
            )

        for block_ids, ranks in batches:
            block_ids = block_ids.to_numpy()
            starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
            runs = zip(block_ids[starts], np.split(ranks.to_numpy(), starts[1:]))
            cells = [
                np.searchsorted(get_rank_offsets(block_id), run, "right") - 1
                for block_id, run in runs
            ]
            yield pa.array(np.concatenate(cells), pa.int32())

    return F.arrow_udf(assign_cells, "int")(block, rank)
