"""Joins against lookup tables of unknown size, with handling for heavily skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from featurelab.operators.columns import named
from featurelab.runtime.bounded import collect_bounded, create_local_df
from featurelab.runtime.storage import checkpoint

BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 16
_SAMPLED_ROWS_PER_TASK = 100


class LookupTable:
    """A materialized table of join keys and one value column, with at most one row per key.

    The value is a scalar or a struct of numbers. The table's size is estimated once. Tables up to
    ``BROADCAST_BYTES`` are broadcast. Larger ones use a salted shuffle join that spreads each hot
    key across tasks in proportion to its row count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, self.keys = table, list(keys)
        self.is_broadcast = _size_in_bytes(table) <= BROADCAST_BYTES

    @classmethod
    def compute(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Checkpoint ``table`` eagerly so later joins see the same rows without recomputing it."""
        return cls(checkpoint(table), keys)

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Left join the lookup value as ``output_col``. Null and unmatched keys yield null."""
        (value_col,) = (name for name in self.table.columns if name not in self.keys)
        table = self.table.withColumnRenamed(value_col, output_col)
        if self.is_broadcast:
            joined_df = df.join(F.broadcast(table), self.keys, "left")
        else:
            joined_df = self._salted_join(df, table)
        return joined_df.select(*map(named, df.columns), output_col)

    def _salted_join(self, df: DataFrame, table: DataFrame) -> DataFrame:
        key_hash = F.xxhash64(*(F.col(key).cast("string") for key in self.keys))
        hot_keys_df = F.broadcast(_find_hot_keys(df, key_hash))

        def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = input_df.join(
                hot_keys_df, key_hash == F.col("_key_hash"), "left"
            )
            return joined_df.select(*map(named, input_df.columns), salt.alias("_salt"))

        num_salts = F.coalesce("_tasks", F.lit(1))
        salted_df = add_salt(df, F.pmod(F.spark_partition_id(), num_salts))
        replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted_df.join(replicated_df, [*self.keys, "_salt"], "left")


def _size_in_bytes(table: DataFrame) -> int:
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    dtypes = [field.dataType for field in table.schema]
    num_fields = sum(
        len(dtype) if isinstance(dtype, StructType) else 1 for dtype in dtypes
    )
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(col)) for col in string_cols),
        F.lit(_FIELD_BYTES * num_fields),
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    """Sample ``df`` to find keys with more rows than half an average shuffle partition.

    Return the hash and salt count of each, for at most twice as many keys as there are partitions.
    """
    spark = df.sparkSession
    max_hot_keys = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_count = max(df.count(), 1)
    sample_size = min(row_count, max_hot_keys * _SAMPLED_ROWS_PER_TASK)
    hot_keys_df = (
        df.select(key_hash.alias("_key_hash"))
        .sample(sample_size / row_count, seed=0)
        .groupBy("_key_hash")
        .agg((F.count("*") * max_hot_keys / sample_size).alias("load"))
        .filter(F.col("load") > 1)
        .orderBy(F.desc("load"))
        .limit(max_hot_keys)
    )
    hot_keys = collect_bounded(hot_keys_df, max_hot_keys, "frequent keys")
    salt_counts = [(row["_key_hash"], math.ceil(row["load"])) for row in hot_keys]
    return create_local_df(spark, salt_counts, "_key_hash bigint, _tasks int")
