import math

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from featurelab.functions.features import label_to_name, map_encode, one_hot_vector
from featurelab.operators import encoding
from featurelab.operators.columns import (
    missing_to_null,
    select_by_prefix,
    select_existing,
)
from featurelab.operators.encoding import LabelEncoder, OneHotEncoder
from featurelab.operators.imputation import GroupMedianImputer, ModeImputer
from featurelab.operators.profiling import describe, histograms
from featurelab.operators.scaling import Standardizer
from featurelab.runtime.bounded import create_local_df
from featurelab.sources.fitted_state import load_fitted, save_fitted
from featurelab.sources.output import OutputFolder
from tests.support import collect_sorted_rows


def _make_column_df(spark, values, data_type):
    return create_local_df(spark, enumerate(values), f"id int, x {data_type}")


def _collect_column(df, column="x"):
    return [row[column] for row in df.orderBy("id").collect()]


def test_only_nan_and_empty_strings_become_null(spark):
    assert _collect_column(
        missing_to_null(_make_column_df(spark, ["", " ", "NA"], "string"))
    ) == [None, " ", "NA"]
    numeric_df = missing_to_null(
        _make_column_df(spark, [math.nan, math.inf, 0], "float")
    )
    assert _collect_column(numeric_df) == [None, math.inf, 0]
    assert dict(numeric_df.dtypes)["x"] == "float"


def test_selection_skips_missing_columns_and_preserves_order_within_prefix(spark):
    df = spark.range(1).select(
        *(F.lit(0).alias(name) for name in ["b_2", "a_.", "k", "b_`"])
    )
    assert select_existing(df, ["k", "absent", "a_."]).columns == ["k", "a_."]
    assert select_by_prefix(df, ["k"], ["a_", "b_"]).columns == [
        "k",
        "a_.",
        "b_2",
        "b_`",
    ]


def test_group_median_imputer_skips_unmatched_groups_and_is_idempotent(spark):
    rows = [
        ("a", 20.0),
        ("a", 5.0),
        ("a", None),
        ("b", None),
        (None, 9.0),
        (None, None),
    ]
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    df = create_local_df(spark, indexed_rows, "id int, g string, x double")
    imputed_df = GroupMedianImputer.fit(df, "x", ["g"]).transform(df)
    assert imputed_df.columns == df.columns
    assert _collect_column(imputed_df) == [20, 5, 12.5, None, 9, None]
    assert collect_sorted_rows(
        GroupMedianImputer.fit(imputed_df, "x", ["g"]).transform(imputed_df)
    ) == collect_sorted_rows(imputed_df)


def test_mode_imputer_breaks_ties_by_smallest_value_or_first_occurrence(spark):
    df = _make_column_df(spark, [None, None, None, "S", "C", "C", "S", "A"], "string")
    assert ModeImputer.fit(df, "x").mode == "C"
    assert ModeImputer.fit(df, "x", seen_by="id").mode == "S"
    all_null_df = _make_column_df(spark, [None], "string")
    assert _collect_column(
        ModeImputer.fit(all_null_df, "x").transform(all_null_df)
    ) == [None]


def test_unseen_categories_encode_to_null_or_zero_vector(spark):
    train_df = _make_column_df(spark, ["b", "b", "B", "a", None], "string")
    test_df = _make_column_df(spark, ["a", "z", None], "string")
    assert _collect_column(
        LabelEncoder.fit(train_df, "x").transform(test_df, "n"), "n"
    ) == [1, None, None]
    one_hot_df = test_df.withColumn("x", OneHotEncoder.fit(train_df, ["x"]).flags("x"))
    assert _collect_column(one_hot_df) == [[0, 1, 0], [0, 0, 0], [0, 0, 0]]


def test_one_hot_column_names_avoid_case_insensitive_collisions(spark):
    df = _make_column_df(spark, ["c", "C", "c_2"], "string")
    encoded_df = OneHotEncoder.fit(df, ["x"], seen_by="id").transform(df)
    assert encoded_df.columns[2:] == ["X_c_2", "X_C", "X_c_2_2"]
    assert [row[2:] for row in collect_sorted_rows(encoded_df)] == [
        (1, 0, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_one_hot_encoder_raises_when_max_levels_exceeded(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 2)
    with pytest.raises(ValueError, match="more than 2 levels"):
        OneHotEncoder.fit(_make_column_df(spark, "abc", "string"), ["x"])


def test_strict_map_encode_reports_unmapped_value(spark):
    df = _make_column_df(spark, ["male", "Male"], "string")
    assert _collect_column(df.withColumn("x", map_encode(F.col("x"), {"male": 1}))) == [
        1,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="no code for the value 'Male'"):
        df.select(map_encode(F.col("x"), {"male": 1}, strict=True)).collect()


def test_out_of_range_labels_map_to_zero_vector_and_null_name(spark):
    df = _make_column_df(spark, [0, 1, 2, -1, None], "int")
    one_hot_df = df.withColumn("x", one_hot_vector(F.col("x"), 2))
    assert _collect_column(one_hot_df) == [[1, 0], [0, 1], [0, 0], [0, 0], [0, 0]]
    assert _collect_column(df.withColumn("x", label_to_name(F.col("x"), "ab"))) == [
        "a",
        "b",
        *[None] * 3,
    ]


@pytest.mark.parametrize(
    ("values", "scaled"),
    [
        ([1.0, 3.0, None], [-1, 1, None]),
        ([1e12 + 1, 1e12 + 3], [-1, 1]),
        ([0.1] * 99 + [None], [0] * 99 + [None]),
        ([None], [None]),
    ],
)
def test_z_scores_use_population_stddev(spark, values, scaled):
    df = _make_column_df(spark, values, "double")
    assert _collect_column(Standardizer.fit(df, ["x"]).transform(df)) == scaled


def test_individual_operators_can_be_saved_and_loaded(spark, tmp_path):
    df = _make_column_df(spark, [0.1, 0.2, None], "double").withColumn(
        "g", F.lit("all")
    )
    for fitted in (Standardizer.fit(df, ["x"]), GroupMedianImputer.fit(df, "x", ["g"])):
        save_fitted(spark, str(tmp_path), fitted)
        loaded = load_fitted(spark, str(tmp_path), type(fitted))
        assert collect_sorted_rows(loaded.transform(df)) == collect_sorted_rows(
            fitted.transform(df)
        )


def test_load_fitted_rejects_partially_saved_state(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    save_fitted(spark, str(tmp_path), ModeImputer("x", "old"))
    monkeypatch.setattr(OutputFolder, "tables", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        save_fitted(spark, str(tmp_path), ModeImputer("x", "new"))
    with pytest.raises(FileNotFoundError, match="not saved completely"):
        load_fitted(spark, str(tmp_path), ModeImputer)


def test_describe_interpolates_quartiles_and_uses_sample_stddev(spark):
    (row,) = collect_sorted_rows(
        describe(_make_column_df(spark, [1, 2, 3, 4, None], "int"), ["x"])
    )
    assert row == pytest.approx(("x", 4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4))


def test_histograms_include_max_in_last_bin_and_exclude_non_finite_values(spark):
    df = _make_column_df(
        spark, [0, 0.5, 3, math.inf, -math.inf, math.nan, None], "double"
    )
    assert collect_sorted_rows(histograms(df, ["x"], bins=3), "bin_no") == [
        ("x", 0, 0, 1, 2),
        ("x", 1, 1, 2, 0),
        ("x", 2, 2, 3, 1),
    ]
