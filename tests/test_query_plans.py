"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurelab.operators.splits import OrderedSplit
from featurelab.plans import images, passengers, runs, text
from featurelab.sources.tables import read_table
from tests.support import add_parquet_file, physical_plan


@pytest.fixture(scope="module")
def many_files(spark, tiny_data, tmp_path_factory):
    """Write tables with one file per core so jobs do not repartition just for parallelism."""
    data_dir = tmp_path_factory.mktemp("many_files")
    core_count = spark.sparkContext.defaultParallelism
    for name in ("sentences", "images", "network_weights", "ngram_weights"):
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        for core in range(core_count):
            add_parquet_file(data_dir, name, table[core::core_count])
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        text.decode_sequences,
        text.semantic_noise,
        text.single_token_edits,
        text.ngram_text_scores,
        text.embed_with_positions,
        text.transformer_scores,
        images.dense_network_scores,
    ],
)
def test_applying_vocabulary_or_model_does_not_shuffle(spark, many_files, job):
    plan = physical_plan(job(spark, many_files))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") <= 1


def test_image_indexing_does_not_shuffle_pixels(spark, many_files, executed_plans):
    images.image_dataset_normalized(spark, many_files)
    pixel_scan_plans = [
        plan for plan in executed_plans if re.search("FileScan.*pixels", plan)
    ]
    assert len(pixel_scan_plans) == 2
    assert not any(re.search(r"\bExchange", plan) for plan in pixel_scan_plans)


@pytest.mark.parametrize(
    "job", [passengers.passenger_features_fixed, passengers.passenger_features_open]
)
def test_feature_job_scans_input_at_most_four_times(spark, tiny_data, monkeypatch, job):
    df = passengers.features.read_passengers(spark, tiny_data)
    rows_read = spark.sparkContext.accumulator(0)
    count_row = F.udf(lambda: rows_read.add(1) is None, "boolean").asNondeterministic()
    monkeypatch.setattr(
        passengers.features, "read_passengers", lambda *_: df.filter(count_row())
    )
    job(spark, tiny_data).collect()
    assert 0 < rows_read.value <= 4 * df.count()


def _scan_detail(df, field_name):
    return re.search(rf"{field_name}: (.*)", physical_plan(df, "formatted")).group(1)


def test_scan_prunes_unused_columns(spark, tiny_data):
    read_schema = _scan_detail(
        passengers.standardize_numeric(spark, tiny_data), "ReadSchema"
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "passenger_id",
        "age",
        "sibsp",
        "parch",
        "fare",
    ]


def test_filters_are_pushed_down_to_scan(spark, tiny_data):
    for job, split in [
        (runs.classification_report, "test"),
        (images.channel_stats, "train"),
    ]:
        assert f"EqualTo(split,{split})" in _scan_detail(
            job(spark, tiny_data), "PushedFilters"
        )
    sentences_df = read_table(spark, tiny_data, "sentences")
    test_df = OrderedSplit.fit(sentences_df, "text_id").rows(sentences_df, "test")
    assert "GreaterThanOrEqual(text_id," in _scan_detail(test_df, "PushedFilters")
