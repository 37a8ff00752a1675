import csv
import shutil
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurelab.plans import passengers
from featurelab.plans.passengers.holdout import SurvivalModel
from featurelab.plans.passengers.preparation import (
    OPEN_CONFIG,
    PassengerPreprocessor,
    read_passengers,
)
from featurelab.sources.fitted_state import load_fitted, save_fitted
from tests import awkward_rows
from tests.support import (
    add_parquet_file,
    assert_same_table,
    read_report,
    read_rows,
    collect_sorted_rows,
)

# Synthetic passenger records with the same headers as the source CSV files.
RAW_CSV = """PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked
1,0,3,"Reed, Mr. Al",male,20,1,0,T1,8.5,,S
2,1,1,"Lane, Mrs. Bo ""Dee"", Sr",female,38,1,0,T2,70,C12,C
3,0,3,"Moss, Master. Ed",male,5,3,1,T3,20,,S
4,0,3,"St. Clair, Mr. Fin",male,NA,0,0,T4,8,F G10,Q
5,1,1,"Park, Miss. Gem",female,,0,0,T5,80,B7,
6,0,1,"Quin, Dr. Hal",male,45,0,0,T6,35,T,C
7,1,2,No Title,female,,0,2,T7,13,,
"""


@pytest.fixture
def delivered(tmp_path):
    (tmp_path / "delivered.csv").write_text(RAW_CSV)
    return str(tmp_path / "delivered.csv")


def _read_output_csv(directory):
    rows = []
    for part_path in directory.glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return sorted(rows, key=lambda row: int(row["passenger_id"]))


def test_fixed_features_from_csv(spark, delivered, tmp_path):
    output_dir = tmp_path / "out"
    features_df = passengers.passenger_features_fixed(
        spark, output_dir=str(output_dir), csv_path=delivered
    )
    ages = np.array([20, 38, 5, 12.5, 38, 45])
    expected = [*((ages - ages.mean()) / ages.std()), None]
    assert [
        age for _, age in collect_sorted_rows(features_df["passenger_id", "age"])
    ] == pytest.approx(expected)

    output_rows = _read_output_csv(output_dir / "features")
    unseen_deck_cols = {"deck_a", "deck_d", "deck_e", "deck_g"}
    assert list(output_rows[0]) == [
        name for name in features_df.columns if name not in unseen_deck_cols
    ]
    assert [row["embarked_c"] for row in output_rows] == list("0100111")
    codes = {row["sex"]: row["code"] for row in read_rows(output_dir / "sex_codes")}
    assert codes == {"female": 0, "male": 1}
    missing_stats = {
        row.pop("column_name"): row for row in read_report(output_dir, "missing_values")
    }
    assert list(missing_stats["age"].values()) == [6, "double", 7, 3, 1]
    summary = {
        row["column_name"]: row for row in read_report(output_dir, "feature_summary")
    }
    assert summary["fare"]["std_value"] == pytest.approx(np.sqrt(7 / 6))
    preview_rows = [
        (row["side"], row["passenger_id"]) for row in read_report(output_dir, "preview")
    ]
    assert sorted(preview_rows) == [("head", n) for n in range(1, 6)] + [
        ("tail", n) for n in range(3, 8)
    ]


def test_features_can_share_parent_directory_with_input_but_not_overlap(
    spark, tiny_data, tmp_path
):
    exported_df = passengers.passenger_csv_export(spark, tiny_data, str(tmp_path))
    job = partial(passengers.passenger_features_fixed, spark, output_dir=str(tmp_path))
    assert (
        job(csv_path=f"{tmp_path}/passengers", multi_line=True).count()
        == exported_df.count()
    )
    shutil.copytree(tmp_path / "passengers", tmp_path / "features" / "input")
    with pytest.raises(ValueError, match="would overlap the input"):
        job(csv_path=f"{tmp_path}/features/input", multi_line=True)


@pytest.mark.parametrize("tables", ["tiny_data", "awkward_data", "empty_data"])
def test_preview_matches_head_and_tail_of_both_exports(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    preview_rows = passengers.finished_features_preview(spark, data_dir).collect()
    for variant in ("fixed", "open"):
        export_job = getattr(passengers, f"passenger_features_{variant}")
        export_job(spark, data_dir, f"{tmp_path}/{variant}")
        output_rows = _read_output_csv(tmp_path / variant / "features")
        variant_rows = sorted(row for row in preview_rows if row.variant == variant)
        assert [row.row_no for row in variant_rows] == list(
            range(1, len(output_rows[:5]) + 1)
        ) * 2
        for row, expected in zip(
            variant_rows, output_rows[:5] + output_rows[-5:], strict=True
        ):
            passenger_id, *values = (
                float(value) if value else None for value in expected.values()
            )
            assert (float(row.passenger_id), row.row_count) == (
                passenger_id,
                len(output_rows),
            )
            assert row.column_values == pytest.approx(values)
            headers = [name.lower().removesuffix("_2") for name in list(expected)[1:]]
            assert [name.lower() for name in row.column_names] == headers
            assert "Title_Mr" in row.column_names


def test_open_features_keep_all_categories_in_first_seen_order(
    spark, delivered, tmp_path
):
    passengers.passenger_features_open(
        spark, output_dir=str(tmp_path), csv_path=delivered
    )
    output_rows = _read_output_csv(tmp_path / "features")
    assert " ".join(list(output_rows[0])[11:]) == (
        "Embarked_S Embarked_C Embarked_Q Title_Mr Title_Mrs Title_Master Title_Rare Title_Miss "
        "Deck_Unknown Deck_C Deck_F Deck_B Deck_T"
    )
    assert [row["Embarked_S"] for row in output_rows] == list("1010101")
    assert {row["scaled_mean"] for row in read_report(tmp_path, "scaling")} == {0}


def test_open_features_quarantine_unmapped_sex_values_and_are_case_sensitive(
    spark, awkward_data, tmp_path
):
    features_df = passengers.passenger_features_open(spark, awkward_data, str(tmp_path))
    quarantined_rows = read_rows(tmp_path / "quarantine")
    assert {row["sex"] for row in quarantined_rows} == {
        "Male",
        "female ",
        "other",
        None,
    }
    output_rows = _read_output_csv(tmp_path / "features")
    assert len(output_rows) + len(quarantined_rows) == len(awkward_rows.PASSENGERS)
    assert {"Deck_C", "Deck_c_2", "Deck_.", "Deck_`"} <= set(output_rows[0])
    indicators = [
        flags
        for _, flags in collect_sorted_rows(features_df["passenger_id", "indicators"])
    ]
    assert [
        list(map(int, list(row.values())[11:])) for row in output_rows
    ] == indicators


def test_error_lists_missing_required_columns(spark, tiny_data, tmp_path):
    table = pq.read_table(f"{tiny_data}/passengers.parquet").drop_columns(
        ["age", "cabin"]
    )
    with pytest.raises(ValueError, match="lacks the required columns: age, cabin"):
        passengers.passenger_features_fixed(
            spark, add_parquet_file(tmp_path, "passengers", table)
        )
    (tmp_path / "short.csv").write_text(RAW_CSV.replace("Fare", "Price"))
    with pytest.raises(ValueError, match="lacks the required columns: fare"):
        passengers.passenger_features_open(spark, csv_path=str(tmp_path / "short.csv"))


def test_rerun_after_interruption_leaves_no_partial_or_duplicate_output(
    spark, tiny_data, tmp_path
):
    expected = passengers.manifest_to_features(
        spark, tiny_data, str(tmp_path)
    ).toArrow()
    stale_task_dir = tmp_path / "features" / "_temporary" / "0" / "task_1"
    stale_task_dir.mkdir(parents=True)
    for directory in (stale_task_dir, tmp_path / "features"):
        (directory / "part-09999.csv").write_text("passenger_id\n123")
    assert_same_table(
        passengers.manifest_to_features(spark, tiny_data, str(tmp_path)), expected
    )


def test_ingest_writes_every_line_to_records_or_quarantine(
    spark, awkward_data, tmp_path
):
    line_count = passengers.manifest_csv_ingest(
        spark, awkward_data, str(tmp_path)
    ).count()
    quarantined_rows = read_rows(tmp_path / "quarantine")
    assert (
        len(read_rows(tmp_path / "records" / "status=ok")) + len(quarantined_rows)
        == line_count
    )
    assert {
        "line_id": 102,
        "file_name": "broken.csv",
        "line_no": 2,
        "raw_line": "nothing usable",
        "status": "bad_shape",
        "reason": "broken quoting, or not 12 fields",
    } in quarantined_rows
    reasons = {
        row["reason"] for row in quarantined_rows if row["status"] == "bad_value"
    }
    assert reasons == {
        "passenger_id is missing",
        "passenger_id is not of type bigint",
        "survived is not of type int",
        "age is not of type double",
    }


def test_reloaded_preprocessor_matches_original(spark, awkward_data, tmp_path):
    df = read_passengers(spark, awkward_data)
    fitted = PassengerPreprocessor.fit(df, OPEN_CONFIG)
    save_fitted(spark, str(tmp_path), fitted)
    loaded = load_fitted(spark, str(tmp_path), PassengerPreprocessor)
    assert loaded.indicators == fitted.indicators
    assert_same_table(loaded.transform(df), fitted.transform(df))


def _assert_within_rank_error(estimate, values, probability):
    values = values.dropna()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values > estimate).sum() <= (1 - probability + 0.001) * len(values) + 1


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_approximate_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    input_pdf = pd.read_parquet(f"{data_dir}/passengers.parquet")
    rows = passengers.passenger_quartiles_approx(spark, data_dir).collect()
    assert [row.column_name for row in rows] == ["age", "sibsp", "parch", "fare"]
    for name, count, min_value, *quartiles, max_value in rows:
        assert (count, min_value, max_value) == (
            input_pdf[name].count(),
            input_pdf[name].min(),
            input_pdf[name].max(),
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            _assert_within_rank_error(estimate, input_pdf[name], probability)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_approximate_median_imputes_only_missing_fares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    input_pdf = pd.read_parquet(f"{data_dir}/passengers.parquet").set_index(
        "passenger_id"
    )
    rows = passengers.impute_fare_approx_median(spark, data_dir).collect()
    assert len(rows) == len(input_pdf)
    assert any(row.fare_filled for row in rows)
    for passenger_id, fare, is_imputed in rows:
        original = input_pdf.loc[passenger_id]
        if pd.notna(original.fare):
            assert (fare, is_imputed) == (original.fare, False)
            continue
        group_fares = input_pdf.fare[
            (input_pdf.pclass == original.pclass)
            & (input_pdf.sex == (original.sex or None))
        ]
        assert is_imputed == (fare is not None) == (group_fares.count() > 0)
        if is_imputed:
            _assert_within_rank_error(fare, group_fares, 0.5)


def test_survival_model_predicts_holdout_set_and_reloads(spark, small_data, tmp_path):
    predictions_df = passengers.train_survival_classifier(
        spark, small_data, str(tmp_path)
    )
    predictions_pdf = predictions_df.toPandas()
    assert len(predictions_pdf) == 1200
    assert predictions_pdf.probability.between(0, 1).all()
    assert (predictions_pdf.prediction == predictions_pdf.survived)[
        predictions_pdf.survived.notna()
    ].mean() > 0.7

    holdout_df = read_passengers(spark, small_data).where(
        F.col("passenger_id") >= int(predictions_pdf.passenger_id.min())
    )
    loaded_model = load_fitted(spark, f"{tmp_path}/model", SurvivalModel)
    assert_same_table(loaded_model.transform(holdout_df), predictions_df)


def test_holdout_labels_do_not_leak_into_survival_predictions(spark, tmp_path):
    rows = awkward_rows.PASSENGERS
    relabelled_rows = rows[:9] + [
        (passenger_id, 1 - label, *rest) for passenger_id, label, *rest in rows[9:]
    ]
    original_df, relabelled_df = (
        passengers.train_survival_classifier(
            spark, add_parquet_file(tmp_path / name, "passengers", input_rows)
        )
        for name, input_rows in (("first", rows), ("second", relabelled_rows))
    )
    assert_same_table(original_df.drop("survived"), relabelled_df.drop("survived"))


@pytest.mark.parametrize(("label", "probability"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_survival_model_handles_single_class_or_all_null_labels(
    spark, tmp_path, label, probability
):
    rows = [
        (passenger_id, label, *rest)
        for passenger_id, _, *rest in awkward_rows.PASSENGERS
    ]
    predictions_df = passengers.train_survival_classifier(
        spark, add_parquet_file(tmp_path, "passengers", rows)
    )
    assert [row.probability for row in predictions_df.collect()] == [probability] * 5
