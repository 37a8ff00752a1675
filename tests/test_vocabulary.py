import pytest
from pyspark.sql import functions as F

from featurelab.functions.text import count_unknown, tokenize
from featurelab.operators.vocabulary import (
    Vocabulary,
    count_tokens,
    count_tokens_and_lengths,
)
from featurelab.operators.vocabulary_sketch import estimate_vocabulary
from featurelab.plans import text
from featurelab.runtime.bounded import create_local_df
from tests import brute_force
from tests.support import read_report, read_rows, collect_sorted_rows, settings


@pytest.fixture
def texts(spark):
    rows = enumerate(["B a b", "A c, ñu.", "Solo", "", None])
    df = create_local_df(spark, rows, "id bigint, text string")
    return df.withColumn("tokens", tokenize(F.col("text")))


def test_breaks_ties_by_first_occurrence_and_truncates_and_pads_sequences(texts):
    vocabulary = Vocabulary.fit(texts, "id", F.col("tokens"), size=5)
    assert vocabulary == Vocabulary(("<PAD>", "<UNK>", "b", "a", "c"), (0, 0, 2, 2, 1))
    encoded_df = texts.select(
        "id",
        vocabulary.encode(F.col("tokens"), length=4),
        count_unknown(F.col("tokens"), vocabulary.words),
    )
    assert [row[1:] for row in collect_sorted_rows(encoded_df)] == [
        ([2, 3, 2, 0], 0),
        ([3, 4, 1, 1], 3),
        ([1, 0, 0, 0], 1),
        ([0, 0, 0, 0], 0),
        ([0, 0, 0, 0], 0),
    ]


def test_counts_tokens_and_lengths_in_single_pass(spark, executed_plans):
    rows = enumerate(["3 3 a", "b c 0", "Solo", "", None])
    df = create_local_df(spark, rows, "id bigint, text string").repartition(2)
    counts_df, lengths_df = count_tokens_and_lengths(df, "id", tokenize(F.col("text")))
    assert collect_sorted_rows(lengths_df) == [(0, 2), (1, 1), (3, 2)]
    assert sum(plan.count("regexp_extract_all") for plan in executed_plans) == 1
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        count_tokens(df, "id", tokenize(F.col("text")))
    )


def test_tokenize_lowercases_unicode_and_is_idempotent(spark):
    raw_text = "ΟΔΟΣ İz STRAẞE e\u0301\u00a0¿Qué?😀😀"
    tokens = tokenize(F.lit(raw_text))
    first_pass, second_pass = (
        spark.range(1).select(tokens, tokenize(F.array_join(tokens, " "))).first()
    )
    assert first_pass == second_pass == brute_force.tokens(raw_text)


def test_out_of_vocabulary_ids_decode_to_null(spark):
    df = create_local_df(
        spark, [(0, [2, 0, 3, -1, None]), (1, None)], "id int, ids array<int>"
    )
    decoded = Vocabulary(("<PAD>", "<UNK>", "a"), (0, 0, 1)).decode(F.col("ids"))
    assert collect_sorted_rows(df.select("id", decoded)) == [
        (0, ["a", "<PAD>", *[None] * 3]),
        (1, None),
    ]


def test_vocabulary_round_trips_and_rejects_id_gaps_and_invalid_size(spark, texts):
    vocabulary = Vocabulary.fit(texts, "id", F.col("tokens"))
    assert Vocabulary.from_table(vocabulary.to_table(spark)) == vocabulary
    with pytest.raises(ValueError, match="gaps"):
        Vocabulary.from_table(vocabulary.to_table(spark).filter("token_id <> 3"))
    with pytest.raises(ValueError, match="entries"):
        Vocabulary.fit(texts, "id", F.col("tokens"), size=1)


def test_dataset_job_writes_vocabulary_splits_and_split_sizes(
    spark, tiny_data, tmp_path
):
    text.text_dataset_build(spark, tiny_data, str(tmp_path))
    assert [row["token"] for row in read_rows(tmp_path / "vocabulary")[:2]] == [
        "<PAD>",
        "<UNK>",
    ]
    sizes = {"train": 140, "val": 30, "test": 30}
    assert read_report(tmp_path, "split_sizes") == sizes
    assert {
        split: len(read_rows(tmp_path / f"samples/split={split}")) for split in sizes
    } == sizes


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
def test_estimated_vocabulary_matches_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = brute_force.token_counts(brute_force.table(data_dir, "documents"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = collect_sorted_rows(text.vocabulary_approx(spark, data_dir))
    assert [row[0] for row in rows] == list(range(2, 2 + min(len(counts), 4998)))
    assert [row[2] for row in rows] == [count for _, count in counts.most_common(4998)]
    for _, token, freq_estimate, distinct_tokens, total_tokens in rows[
        :: len(rows) // 50 + 1
    ]:
        assert (freq_estimate, total_tokens) == (counts[token], counts.total())
        assert distinct_tokens == pytest.approx(len(counts), rel=0.05)


@pytest.mark.parametrize("frequent_share", [0.5, 0.0])
def test_sketch_over_capacity_respects_error_bound_and_vocabulary_size(
    spark, frequent_share
):
    total_tokens, relative_error = 40_000, 0.002
    id_col = F.col("id")
    token = (
        F.when(id_col < total_tokens * frequent_share, id_col % 20)
        .otherwise(id_col)
        .cast("string")
    )
    rows = estimate_vocabulary(
        spark.range(total_tokens), F.array(token), 22, relative_error
    ).collect()
    assert len(rows) == 20
    if frequent_share:
        assert {int(row.token) for row in rows} == set(range(20))
    for row in rows:
        assert (
            abs(row.freq_estimate - (total_tokens * frequent_share / 20 or 1))
            <= relative_error * total_tokens
        )
        assert row.total_tokens == total_tokens
        assert row.distinct_tokens == pytest.approx(
            total_tokens * (1 - frequent_share), rel=0.03
        )
