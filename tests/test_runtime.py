import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from featurelab.runtime.bounded import collect_bounded, nested_literal
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import (
    exists,
    new_scratch_path,
    read_json,
    get_checkpoint_dir,
    working_tables,
    write_json,
)
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table, spread
from tests.support import add_parquet_file, read_rows, collect_sorted_rows


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_nested_literal_preserves_precision_and_special_characters(spark):
    numbers = [0.1 + 0.2, 5e-324, float("inf")]
    strings = ['"\\\n', "😀", ""]
    df = spark.range(1).select(
        nested_literal(numbers, "array<double>"),
        nested_literal(strings, "array<string>"),
    )
    assert tuple(df.first()) == (numbers, strings)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "job") for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def _mock_session_without_checkpoint_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={}), checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session, _ = _mock_session_without_checkpoint_dir(master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session, checkpoint_dirs = _mock_session_without_checkpoint_dir("local[2]")
    assert [get_checkpoint_dir(session)] == checkpoint_dirs
    assert os.path.isdir(checkpoint_dirs[0])


def test_json_files_round_trip(spark, tmp_path):
    write_json(spark, f"{tmp_path}/a/b.json", {"ñ": [1, None]})
    assert read_json(spark, f"{tmp_path}/a/b.json") == {"ñ": [1, None]}
    with pytest.raises(FileNotFoundError):
        read_json(spark, f"{tmp_path}/absent.json")


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, spark.range(5).count, lambda: 1 / 0)


def test_overwrite_backs_up_previous_table_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    output = OutputFolder(spark, str(tmp_path))
    output.table("numbers", spark.range(4).selectExpr("id % 2 AS odd", "id"), ["odd"])
    overwritten_df = output.table(
        "numbers", spark.range(1).selectExpr("id % 2 AS odd", "id"), ["odd"]
    )
    assert collect_sorted_rows(overwritten_df) == [(0, 0)]
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert [
        len(read_rows(backup_dir))
        for backup_dir in tmp_path.glob("_replaced/*/numbers")
    ] == [4]


@pytest.mark.parametrize("write", [OutputFolder.table, OutputFolder.csv])
def test_failed_overwrite_preserves_previous_output(spark, tmp_path, write):
    output = OutputFolder(spark, str(tmp_path))
    previous_df = write(output, "numbers", spark.range(2))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        write(
            output,
            "numbers",
            spark.range(1, numPartitions=1).selectExpr("1 div id AS id"),
        )
    assert collect_sorted_rows(previous_df) == [(0,), (1,)]
    assert os.listdir(tmp_path) == ["numbers"]


@pytest.mark.parametrize("source", [".", "out/numbers", "out/numbers/part.csv"])
def test_output_path_overlapping_input_raises(spark, tmp_path, source):
    output = OutputFolder.for_job(
        spark, f"{tmp_path}/out", "job", f"file://{tmp_path}/{source}"
    )
    with pytest.raises(ValueError, match="would overlap the input"):
        output.table("numbers", spark.range(1))
    assert os.listdir(tmp_path) == []


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark, "job") as materialize:
        df = materialize(spark.range(1))
        assert collect_sorted_rows(df) == [(0,)]
    assert not any(exists(spark, file) for file in df.inputFiles())


def test_spread_repartitions_only_tables_with_few_small_files(spark, tmp_path):
    base_dir = tmp_path / "with space"
    core_count = spark.sparkContext.defaultParallelism
    data_dir = add_parquet_file(base_dir, "sentences", [(1, "a", 1)])
    single_file_df = read_table(spark, data_dir, "sentences")
    assert spread(single_file_df, "text_id").rdd.getNumPartitions() == core_count
    for _ in range(core_count):
        add_parquet_file(base_dir, "sentences", [])
    multi_file_df = read_table(spark, data_dir, "sentences")
    assert spread(multi_file_df, "text_id") is multi_file_df
