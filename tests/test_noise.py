"""Tests for text noise injection, using deliberately corrupted synthetic sentences."""

import math
import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurelab.functions.noise import edit_tokens, planned_edits, swap_tokens
from featurelab.operators.noise import NoiseCondition, TextNoise, build_noise_conditions
from featurelab.plans import text
from featurelab.runtime.bounded import create_local_df
from tests import brute_force
from tests.support import (
    add_parquet_file,
    assert_same_table,
    physical_plan,
    read_rows,
    collect_sorted_rows,
    settings,
)

WORDS = ["x", "y", "z"]


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _expected_edit_count(token_count, level):
    return max(1, math.floor(token_count * level))


def _noisy_texts(spark, data_dir, noise_type, level):
    noise_job = {"semantic": text.semantic_noise, "syntactic": text.syntactic_noise}[
        noise_type
    ]
    return dict(noise_job(spark, data_dir, level)["text_id", "noisy_text"].collect())


def test_batched_edits_match_sequential_reference(spark):
    rng = random.Random(0)
    rows = [
        ([f"t{n}" for n in range(length)], edit_count, rng.randrange(-(2**63), 2**63))
        for length in [0, 1, 2, 3, 4, 9, 3000] * 5 + [20_000]
        for edit_count in (0, 1, 7, 1500)
    ]
    df = create_local_df(spark, rows, "tokens array<string>, edits int, bits bigint")
    input_cols = list(map(F.col, df.columns))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        noisy_rows = df.select(
            "*", edit_tokens(*input_cols, WORDS), swap_tokens(*input_cols)
        ).collect()
    assert len(noisy_rows) == len(rows)
    for tokens, edit_count, seed, edited, swapped in noisy_rows:
        assert tuple(edited) == brute_force.edited(tokens, edit_count, seed, WORDS)
        assert swapped == brute_force.apply_swaps(tokens, edit_count, seed)


def _assert_uniform(outcomes, category_count):
    counts = Counter(outcomes)
    expected = len(outcomes) / category_count
    assert len(counts) == category_count
    assert all(
        abs(count - expected) < 4.5 * math.sqrt(expected) for count in counts.values()
    )


def test_single_edits_and_swaps_are_uniformly_distributed(spark):
    df = spark.range(18_000).withColumn("tokens", F.lit(list("abcd")))
    noise = TextNoise("id", WORDS)
    rows = df.select(noise.semantic(0.0), noise.syntactic(0.0)).collect()
    _assert_uniform([tuple(edited)[1:] for edited, _ in rows], 3)
    _assert_uniform(
        [tuple(edited.tokens) for edited, _ in rows if edited.replacements], 4 * 3
    )
    _assert_uniform(
        [tuple(edited.tokens) for edited, _ in rows if not edited.replacements], 4 * 2
    )
    _assert_uniform([tuple(swapped) for _, swapped in rows], math.comb(4, 2))


def test_planned_edits_use_double_precision_and_can_be_disabled(spark):
    cases = [(90, 0.7, 1), (9, 0.0, 1), (9, 0.0, 0)]
    edit_counts = [
        planned_edits(F.lit(token_count), level, min_edits)
        for token_count, level, min_edits in cases
    ]
    assert tuple(spark.range(1).select(*edit_counts).first()) == (62, 1, 0)


def test_unknown_noise_type_raises():
    with pytest.raises(ValueError, match="unknown noise type 'loud'"):
        TextNoise("id").tokens_under(NoiseCondition("loud"))


def test_single_token_edits_share_one_uniformly_sampled_position(spark, data_dir):
    sentences = brute_force.table(data_dir, "sentences")
    vocabulary = brute_force.build_word_ids(sentences)
    rows = collect_sorted_rows(text.single_token_edits(spark, data_dir))
    original_tokens = [brute_force.tokens(row["text"]) for row in sentences]
    assert [row[1] for row in rows] == [
        tokens for tokens in original_tokens if len(tokens) > 1
    ]
    for _, tokens, position, word, replaced, deleted, duplicated in rows:
        before = tokens[:position]
        after = tokens[position + 1 :]
        assert word in vocabulary
        assert replaced == [*before, word, *after]
        assert deleted == before + after
        assert duplicated == [*before, tokens[position], tokens[position], *after]
    mean_relative_position = np.mean(
        [(position + 0.5) / len(tokens) for _, tokens, position, *_ in rows]
    )
    assert abs(mean_relative_position - 0.5) < 1.5 / math.sqrt(len(rows))


def test_semantic_noise_edit_counts_match_output(spark, data_dir):
    sentences = brute_force.table(data_dir, "sentences")
    vocabulary = brute_force.build_word_ids(sentences)
    for sentence, row in zip(
        sentences,
        collect_sorted_rows(text.semantic_noise(spark, data_dir)),
        strict=True,
    ):
        (
            _,
            token_count,
            planned_count,
            replacements,
            deletions,
            duplications,
            noisy_text,
        ) = row
        tokens = brute_force.tokens(sentence["text"])
        noisy_tokens = brute_force.tokens(noisy_text)
        assert (token_count, planned_count) == (
            len(tokens),
            _expected_edit_count(len(tokens), 0.1),
        )
        assert noisy_text == " ".join(noisy_tokens)
        assert len(noisy_tokens) == token_count - deletions + duplications
        assert (
            replacements + deletions + duplications == planned_count
            or len(noisy_tokens) <= 1
        )
        new_words = set(noisy_tokens) - set(tokens)
        assert len(new_words) <= replacements
        assert all(word in vocabulary for word in new_words)


def test_syntactic_noise_only_reorders_tokens_and_skips_short_texts(spark, data_dir):
    sentences = brute_force.table(data_dir, "sentences")
    rows = collect_sorted_rows(text.syntactic_noise(spark, data_dir))
    for sentence, (_, token_count, swap_count, noisy_text) in zip(
        sentences, rows, strict=True
    ):
        tokens = brute_force.tokens(sentence["text"])
        assert token_count == len(tokens)
        if token_count <= 3:
            assert (swap_count, noisy_text) == (0, sentence["text"])
            continue
        noisy_tokens = noisy_text.split(" ")
        assert swap_count == _expected_edit_count(token_count, 0.1)
        assert sorted(noisy_tokens) == sorted(tokens)
        assert (
            sum(old != new for old, new in zip(tokens, noisy_tokens)) <= 2 * swap_count
        )


def test_noise_is_applied_to_end_of_long_documents(spark, data_dir):
    documents = brute_force.table(data_dir, "documents")
    rows = collect_sorted_rows(text.document_noise_examples(spark, data_dir))
    for document, row in zip(documents, rows, strict=True):
        _, original, token_count, planned_count, semantic, syntactic = row
        tokens = brute_force.tokens(original)
        assert (original, token_count, planned_count) == (
            document["text"],
            len(tokens),
            _expected_edit_count(token_count, 0.3),
        )
        assert abs(len(brute_force.tokens(semantic)) - token_count) <= planned_count
        assert sorted(brute_force.tokens(syntactic)) == sorted(tokens)
        if token_count > 200:
            assert tokens[-100:] not in (
                semantic.split()[-100:],
                syntactic.split()[-100:],
            )


def test_noisy_datasets_encode_noisy_text_and_preserve_labels(
    spark, data_dir, tmp_path
):
    sentences = {
        row["text_id"]: row for row in brute_force.table(data_dir, "sentences")
    }
    vocabulary = brute_force.build_word_ids(sentences.values())
    rows = text.noisy_datasets(spark, data_dir, str(tmp_path)).collect()
    expected_text = {
        "clean": {text_id: row["text"] for text_id, row in sentences.items()},
        "semantic": _noisy_texts(spark, data_dir, "semantic", 0.2),
        "syntactic": _noisy_texts(spark, data_dir, "syntactic", 0.2),
    }
    for text_id, noise_type, _, label, sample_text, token_ids in rows:
        assert (label, sample_text) == (
            sentences[text_id]["label"],
            expected_text[noise_type][text_id],
        )
        assert token_ids == brute_force.encode(sample_text, vocabulary)
    val_count = len(read_rows(tmp_path / "samples/split=val"))
    assert val_count == math.floor(0.15 * len(sentences))
    assert len(rows) == 3 * len(sentences) - 2 * val_count
    assert len(list(tmp_path.glob("samples/split=*/noise_type=*"))) == 7


def test_random_labels_are_balanced_and_depend_on_seed(spark, small_data):
    labels_pdf = text.random_labels(spark, small_data).toPandas().sort_values("text_id")
    for subset in (
        labels_pdf,
        labels_pdf[labels_pdf.label == 1],
        labels_pdf[labels_pdf.text_id % 2 == 0],
    ):
        assert abs(subset.random_label.mean() - 0.5) < 2.5 / math.sqrt(len(subset))
    reseeded_pdf = (
        text.random_labels(spark, small_data, seed=7).toPandas().sort_values("text_id")
    )
    assert (
        0.4
        < np.mean(
            labels_pdf.random_label.to_numpy() == reseeded_pdf.random_label.to_numpy()
        )
        < 0.6
    )


@pytest.mark.parametrize(
    "job",
    [
        text.random_labels,
        text.single_token_edits,
        text.noisy_datasets,
        text.epoch_shuffle_batches,
    ],
)
def test_random_output_is_independent_of_input_order_and_partitioning(
    spark, tiny_data, tmp_path, job
):
    sentences = pq.read_table(f"{tiny_data}/sentences.parquet")
    for indices in np.array_split(
        np.random.default_rng(0).permutation(len(sentences)), 11
    ):
        add_parquet_file(tmp_path, "sentences", sentences.take(indices))
    assert_same_table(job(spark, str(tmp_path)), job(spark, tiny_data))


def _compute_stored_model_metrics(data_dir, texts_by_id):
    weights = {
        row["gram"]: row["weight"]
        for row in brute_force.table(data_dir, "ngram_weights")
    }
    labelled_rows = [
        row
        for row in brute_force.table(data_dir, "sentences")
        if row["label"] in (0, 1)
    ]
    predictions = [
        brute_force.ngram_prediction(texts_by_id[row["text_id"]], weights)
        for row in labelled_rows
    ]
    return brute_force.accuracy_and_f1(
        [row["label"] for row in labelled_rows], predictions
    )


def _compute_noisy_metrics(spark, data_dir, noise_type, level):
    return _compute_stored_model_metrics(
        data_dir, _noisy_texts(spark, data_dir, noise_type, level)
    )


def test_noise_condition_metrics_match_reference(spark, data_dir):
    clean_texts = {
        row["text_id"]: row["text"] for row in brute_force.table(data_dir, "sentences")
    }
    clean_metrics = _compute_stored_model_metrics(data_dir, clean_texts)
    semantic, syntactic = (
        text.stored_model_conditions(spark, data_dir).sort("noise_type").collect()
    )
    for row in (semantic, syntactic):
        noisy_metrics = _compute_noisy_metrics(spark, data_dir, row.noise_type, 0.2)
        assert row[2:7] == pytest.approx(
            (
                *clean_metrics,
                *noisy_metrics,
                100 * (1 - noisy_metrics[0] / clean_metrics[0]),
            )
        )
    assert semantic.most_harmful == (semantic.drop_pct > syntactic.drop_pct)
    assert semantic.most_harmful != syntactic.most_harmful


def test_noise_sweep_metrics_match_reference(spark, awkward_data):
    labelled_rows = [
        r for r in brute_force.table(awkward_data, "sentences") if r["label"] in (0, 1)
    ]
    lengths = [len(brute_force.tokens(row["text"])) for row in labelled_rows]
    rows = text.stored_model_noise_sweep(spark, awkward_data).collect()
    assert len(rows) == 12
    for noise_type, level, text_count, planned_count, *metrics in rows:
        max_skipped_length = 1 if noise_type == "semantic" else 3
        assert text_count == len(labelled_rows)
        assert planned_count == sum(
            _expected_edit_count(length, level)
            for length in lengths
            if length > max_skipped_length
        )
        assert metrics == pytest.approx(
            _compute_noisy_metrics(spark, awkward_data, noise_type, level)
        )


def test_sweep_uses_one_udf_per_noise_type_and_matches_per_level_results(spark):
    rows = [(n, [f"t{position}" for position in range(n * n % 37)]) for n in range(40)]
    df = create_local_df(spark, rows, "id int, tokens array<string>")
    noise = TextNoise("id", WORDS)
    conditions = build_noise_conditions(0.5, 0.0, 0.2)
    sweep_df = noise.expand(df, conditions)
    udf_calls = re.findall(r"\b(edit|swap)\(", physical_plan(sweep_df))
    assert sorted(udf_calls) == ["edit", "swap"]
    expected_df = reduce(
        lambda a, b: a.union(b),
        (noise.expand(df, [condition]) for condition in conditions),
    )
    assert_same_table(sweep_df, expected_df)
