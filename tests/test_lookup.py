from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurelab.operators import lookup, ordering, quantiles
from featurelab.operators.lookup import LookupTable
from featurelab.plans import passengers, text
from featurelab.plans.passengers import sql as passenger_sql
from featurelab.plans.text import sql as text_sql
from tests.support import assert_same_table, run_sql, settings

NO_AUTO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed_rows(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(9000, numPartitions=30).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(0, 9000, 2).select(
        F.col("id").cast("int").alias("key"), -F.col("id")
    )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_broadcast_and_shuffle_joins_keep_each_row_once(
    monkeypatch, skewed_rows, table, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    lookup_table = LookupTable(table.toDF("key", "negative"), ["key"])
    assert lookup_table.is_broadcast == (limit > 0)
    joined_rows = lookup_table.attach(skewed_rows, "found").collect()
    assert sorted(row.id for row in joined_rows) == list(range(9000))
    for _, key, negative in joined_rows:
        assert negative == (-key if key is not None and key % 2 == 0 else None)


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, monkeypatch, skewed_rows, table
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    with settings(
        spark, {**NO_AUTO_BROADCAST_OR_AQE, "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = LookupTable(table.toDF("key", "negative"), ["key"]).attach(
            skewed_rows, "found"
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_broadcast_size_estimate_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    long_key_df = spark.range(1).select(F.repeat(F.lit("x"), 20_000).alias("key"))
    assert not LookupTable(long_key_df, ["key"]).is_broadcast


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (passengers.passenger_features_fixed, passenger_sql.PASSENGER_FEATURES_FIXED),
        (passengers.label_encode_columns, passenger_sql.LABEL_ENCODE_COLUMNS),
        (passengers.category_levels, passenger_sql.CATEGORY_LEVELS),
        (passengers.passenger_describe, passenger_sql.PASSENGER_DESCRIBE),
        (text.ngram_text_scores, text_sql.NGRAM_TEXT_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_match_sql_with_small_data_optimizations_disabled(
    spark, monkeypatch, tiny_data, job, sql
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordering, "MIN_RANGE_BYTES", 128)
    monkeypatch.setattr(quantiles, "MAX_VALUES_IN_MEMORY", 0)
    with settings(spark, NO_AUTO_BROADCAST_OR_AQE):
        assert_same_table(job(spark, tiny_data), run_sql(sql, tiny_data))
