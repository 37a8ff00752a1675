import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featurelab import streaming
from featurelab.runtime.bounded import create_local_df
from featurelab.sources import tables
from featurelab.sources.output import OutputFolder
from featurelab.streaming.sinks import (
    AppendTable,
    MergeSpec,
    UpsertTable,
    read_upserted,
)
from tests import awkward_rows
from tests.support import (
    add_parquet_file,
    assert_same_table,
    read_rows,
    collect_sorted_rows,
)


def _fail_after_write(write_fn):
    def write_then_fail(*args):
        write_fn(*args)
        raise RuntimeError("stopped before the batch was committed")

    return write_then_fail


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (streaming.stream_manifest_upsert, "manifest_lines"),
        (streaming.stream_passenger_features, "manifest_lines"),
        (streaming.stream_vocabulary, "sentences"),
        (streaming.stream_image_scores, "images"),
        (streaming.stream_epoch_metrics, "sample_scores"),
        (streaming.stream_run_standings, "epoch_history"),
    ],
)
def test_output_is_independent_of_arrival_order_batching_and_restarts(
    spark, awkward_data, tmp_path, monkeypatch, job, source
):
    expected_df = job(spark, awkward_data, f"{tmp_path}/at_once")
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_data, data_dir, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    source_table = pq.read_table(Path(awkward_data) / f"{source}.parquet")
    first_batch, *remaining_batches = np.array_split(
        np.random.default_rng(3).permutation(len(source_table)), 3
    )
    run_job = partial(
        job, spark, str(data_dir), f"{tmp_path}/in_parts", files_per_batch=1
    )

    add_parquet_file(data_dir, source, source_table.take(first_batch))
    run_job()
    for batch in remaining_batches:
        add_parquet_file(data_dir, source, source_table.take(batch))
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "append", _fail_after_write(AppendTable.append))
        patch.setattr(UpsertTable, "upsert", _fail_after_write(UpsertTable.upsert))
        with pytest.raises(StreamingQueryException, match="stopped before"):
            run_job()

    assert_same_table(run_job(), expected_df)
    assert_same_table(run_job(), expected_df)
    if (tmp_path / "at_once/quarantine").exists():
        expected_quarantine, actual_quarantine = (
            pq.read_table(tmp_path / name / "quarantine").drop_columns("batch")
            for name in ("at_once", "in_parts")
        )
        assert len(expected_quarantine) > 0
        assert_same_table(actual_quarantine, expected_quarantine)


def test_features_reuse_fitted_state_from_first_run(spark, tmp_path):
    add_parquet_file(tmp_path, "passengers", awkward_rows.PASSENGERS)
    line = "50,1,3,Made Mr. Up,male,,0,0,x,1,,"
    for line_id in (1, 2):
        add_parquet_file(
            tmp_path,
            "manifest_lines",
            [(line_id, "a.csv", 2, line, awkward_rows.timestamp_on_day(1))],
        )
        features_df = streaming.stream_passenger_features(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        new_passenger = (90 + line_id, 1, 3, "", "a", 99.0, 0, 0, "", 9.0, "", "Q")
        add_parquet_file(tmp_path, "passengers", [new_passenger])
    first_row, second_row = collect_sorted_rows(features_df)
    assert first_row[1:] == second_row[1:]


def test_upserts_are_idempotent_and_do_not_rewrite_initial_snapshot(spark, tmp_path):
    def make_counts_df(*keys):
        return create_local_df(spark, [(key, 1) for key in keys], "key int, n bigint")

    output = OutputFolder(spark, str(tmp_path))
    table = UpsertTable(
        output,
        "counts",
        make_counts_df().schema,
        MergeSpec(["key"], ["n"], summed=["n"]),
    )
    assert table.read().isEmpty()
    table.start_from(make_counts_df(*range(100)))
    table.start_from(make_counts_df(999))
    for batch_id in range(7):
        for _replay in range(2):
            table.upsert(make_counts_df(-1, batch_id, batch_id), batch_id)
        expected_counts = [(key, 2 if key <= batch_id else 1) for key in range(100)]
        assert collect_sorted_rows(table.read()) == [
            (-1, batch_id + 1),
            *expected_counts,
        ]
    written_row_counts = [
        len(read_rows(path)) for path in sorted(tmp_path.glob("counts/*"))
    ]
    assert written_row_counts == [100, 2, 3, 2, 5, 2, 3, 2]


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (streaming.stream_manifest_upsert, "passengers", "passenger_id"),
        (streaming.stream_run_standings, "standings", "run_id"),
        (streaming.stream_vocabulary, "token_counts", "token"),
    ],
)
def test_backlog_is_processed_in_bounded_batches_and_output_is_readable_by_path(
    spark, awkward_data, tmp_path, monkeypatch, job, table, key
):
    job(spark, awkward_data, f"{tmp_path}/at_once")
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    job(spark, awkward_data, f"{tmp_path}/bounded")
    assert (tmp_path / "bounded" / table / "000000000002").exists()
    upserted_df = read_upserted(spark, f"{tmp_path}/bounded/{table}")
    assert 0 < upserted_df.count() == upserted_df.select(key).distinct().count()
    assert_same_table(upserted_df, read_upserted(spark, f"{tmp_path}/at_once/{table}"))


def test_uses_rocksdb_state_store_and_preserves_session_config(
    spark, tiny_data, tmp_path
):
    original_conf = spark.conf.getAll
    streaming.stream_epoch_metrics(spark, tiny_data, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.getAll == original_conf
