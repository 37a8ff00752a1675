import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from featurelab.plans import text
from featurelab.sources.bundle import MEMBERS, load_experiment, save_experiment
from featurelab.sources.output import OutputFolder
from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_same_table,
    read_report,
    read_rows,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(scope="module")
def study(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    return text.text_robustness_study(spark, small_data, str(output_dir)), output_dir


def test_noise_reduces_model_accuracy(study):
    results = study[0].toPandas().set_index(["noise_type", "noise_level"])
    clean_accuracy = results.accuracy["clean", 0.0]
    assert len(results) == 13
    assert results.texts.nunique() == 1
    assert clean_accuracy > 0.8
    assert list(results.drop_pct) == pytest.approx(
        list(100 * (clean_accuracy - results.accuracy) / clean_accuracy)
    )
    assert (
        min(results.drop_pct["semantic", 0.5], results.drop_pct["syntactic", 0.5]) > 0
    )
    semantic_is_worse = (
        results.drop_pct["semantic", 0.2] > results.drop_pct["syntactic", 0.2]
    )
    assert set(results.most_harmful) == {
        "semantic" if semantic_is_worse else "syntactic"
    }


def test_study_reports_corpus_statistics_and_saves_bundle(spark, study):
    results_df, output_dir = study
    assert read_report(output_dir, "vocabulary_size") == 5000
    assert read_report(output_dir, "text_lengths")[0]["texts"] == 2000
    assert read_report(output_dir, "split_sizes") == {
        "train": 1400,
        "val": 300,
        "test": 300,
    }
    assert len(read_report(output_dir, "classes")) == 13 * 5
    experiment = load_experiment(spark, f"{output_dir}/bundle")
    assert experiment.history.count() == 15 * 2
    assert_same_table(experiment.results, results_df)


@pytest.mark.parametrize("member", MEMBERS)
def test_load_experiment_rejects_incomplete_bundle(spark, study, tmp_path, member):
    shutil.copytree(
        study[1] / "bundle", tmp_path / "copy", ignore=shutil.ignore_patterns(member)
    )
    with pytest.raises(FileNotFoundError, match=f"lacks these members: {member}$"):
        load_experiment(spark, f"{tmp_path}/copy")


def test_save_experiment_overwrites_entire_bundle(spark, study, awkward_data, tmp_path):
    shutil.copytree(study[1] / "bundle", tmp_path / "bundle")
    rows = collect_sorted_rows(
        text.experiment_bundle_reload(spark, awkward_data, str(tmp_path))
    )
    sentences = brute_force.table(awkward_data, "sentences")
    token_to_id = brute_force.build_word_ids(sentences)
    for sentence, (_, token_ids, saved_score, loaded_score, prediction) in zip(
        sentences, rows, strict=True
    ):
        assert token_ids == brute_force.encode(sentence["text"], token_to_id)
        assert saved_score == loaded_score
        assert prediction == (loaded_score > 0.5)

    previous_files = {file.name for file in (tmp_path / "bundle").rglob("*.parquet")}
    output = OutputFolder(spark, str(tmp_path))
    save_experiment(output, load_experiment(spark, output.path("bundle")))
    assert not previous_files & {file.name for file in (tmp_path / "bundle").rglob("*")}
    saved_token_to_id = {
        row["token"]: row["token_id"]
        for row in read_rows(tmp_path / "bundle/token_to_id")
    }
    assert saved_token_to_id == {"<PAD>": 0, "<UNK>": 1, **token_to_id}
    assert len(read_rows(tmp_path / "bundle/results")) == 3


def _word_order_corpus(data_dir, test_label=None):
    """Write synthetic sentences whose label depends only on the order of two words."""
    rows = [
        (i, f"w{i % 7} " + ("dog bites man" if i % 2 else "man bites dog"), i % 2)
        for i in range(200)
    ]
    if test_label is not None:
        rows[140:] = [
            (text_id, sentence, test_label) for text_id, sentence, _ in rows[140:]
        ]
    return add_parquet_file(data_dir, "sentences", rows)


def test_classifier_learns_word_order_without_label_leakage(spark, tmp_path):
    predictions_df = text.train_text_classifier(
        spark, _word_order_corpus(tmp_path / "a"), str(tmp_path)
    )
    assert [row.prediction for row in predictions_df.orderBy("text_id").collect()] == [
        0,
        1,
    ] * 15
    assert sorted(tuple(row.values()) for row in read_report(tmp_path, "quality")) == [
        ("test", 30, 1, 1),
        ("val", 30, 1, 1),
    ]
    relabelled_df = text.train_text_classifier(
        spark, _word_order_corpus(tmp_path / "b", test_label=0)
    )
    assert_same_table(relabelled_df.drop("label"), predictions_df.drop("label"))


def test_model_memorizes_random_labels_without_generalizing(spark, small_data):
    final_epoch_df = text.random_label_baseline(spark, small_data).where("epoch = 15")
    (_, train_count, train_accuracy), (_, val_count, val_accuracy) = (
        collect_sorted_rows(final_epoch_df["split", "texts", "accuracy"])
    )
    assert (train_count, val_count) == (1400, 300)
    assert train_accuracy > 0.8
    assert abs(val_accuracy - 0.5) < 2 / np.sqrt(val_count)


def test_resumed_training_matches_uninterrupted_training(spark, small_data, study):
    history_df = text.text_training_resume(spark, small_data)
    assert all(row.resumed == (row.epoch > 7) for row in history_df.collect())
    uninterrupted_df = load_experiment(spark, f"{study[1]}/bundle").history
    assert_same_table(history_df.drop("resumed"), uninterrupted_df.drop("resumed"))


def test_noise_trained_models_are_compared_with_clean_baseline(
    spark, small_data, study
):
    results = text.train_on_noisy_text(spark, small_data).toPandas()
    accuracy = results.set_index(["train_noise", "test_noise"]).accuracy
    assert len(accuracy) == 9
    assert accuracy.min() > 0.65
    assert (results.train_texts.nunique(), results.test_texts.nunique()) == (1, 1)
    baseline_accuracy = results.test_noise.map(accuracy["clean"])
    assert list(results.gain) == pytest.approx(
        list(results.accuracy - baseline_accuracy)
    )
    for row in study[0].where("noise_type = 'clean' OR noise_level = 0.2").collect():
        assert accuracy["clean", row.noise_type] == row.accuracy


def test_probabilities_are_independent_of_partitioning_and_arrow_batch_size(
    spark, small_data, tmp_path
):
    sentences = pq.read_table(f"{small_data}/sentences.parquet")
    num_files = os.cpu_count() + 3
    for file_index in range(num_files):
        data_dir = add_parquet_file(
            tmp_path, "sentences", sentences[file_index::num_files]
        )
    expected_df = text.train_text_classifier(spark, small_data)
    task_per_file_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "30",
    }
    with settings(spark, task_per_file_conf):
        assert_same_table(text.train_text_classifier(spark, data_dir), expected_df)


def test_study_lists_all_conditions_for_empty_input(spark, empty_data):
    results = text.text_robustness_study(spark, empty_data, epochs=1).collect()
    assert [(row.texts, row.accuracy) for row in results] == [(0, None)] * 13
