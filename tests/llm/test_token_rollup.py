import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurelab.llm import jobs, token_rollup
from featurelab.llm.byte_pairs import DEFAULT_VOCABULARY, BytePairCodec
from featurelab.llm.token_rollup import (
    TokenRollup,
    count_tokens,
    deleted,
    insert_deltas,
    update_deltas,
)
from featurelab.runtime.bounded import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens bigint, old_tokens bigint"
)


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, f"{tmp_path}/rollup")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")


def _make_counts_df(spark, *rows):
    return create_local_df(spark, rows, COUNTS_SCHEMA)


def _collect_totals(rollup, after_batch=None):
    return collect_sorted_rows(rollup.totals(after_batch), *token_rollup.KEYS)


def test_totals_reflect_inserts_deletes_and_updates(spark, rollup):
    initial_rows = [("web", "en", "v1", 10)] * 2 + [
        ("web", "en", "v2", 7),
        (None, None, "v1", None),
    ]
    rollup.commit(insert_deltas(_make_counts_df(spark, *initial_rows)), "first/day")
    deltas_df = (
        deleted(_make_counts_df(spark, ("web", "en", "v2", 7)))
        .union(
            update_deltas(
                _make_counts_df(
                    spark, ("web", "en", "v1", 4, 10), (None, None, "v1", 3, None)
                )
            )
        )
        .union(insert_deltas(_make_counts_df(spark, ("books", "fr", "v1", 2**40))))
    )
    rollup.commit(deltas_df, 2)
    assert _collect_totals(rollup) == [
        (None, None, "v1", 1, 3),
        ("books", "fr", "v1", 1, 2**40),
        ("web", "en", "v1", 2, 14),
    ]
    first_batch_totals = _collect_totals(rollup, "first/day")
    assert first_batch_totals[1:] == [
        ("web", "en", "v1", 2, 20),
        ("web", "en", "v2", 1, 7),
    ]


def test_commit_is_idempotent_for_replayed_batches(spark, rollup):
    deltas_df = insert_deltas(_make_counts_df(spark, ("web", "en", "v1", 5)))
    reopened = TokenRollup(spark, rollup.folder)
    assert [rollup.commit(deltas_df, batch_id) for batch_id in "bab"] == [
        True,
        True,
        False,
    ]
    assert not reopened.commit(deltas_df, "b")
    assert (reopened.batches(), _collect_totals(reopened)) == (
        ["b", "a"],
        [("web", "en", "v1", 2, 10)],
    )


def test_failed_commit_can_be_retried(spark, rollup, monkeypatch):
    deltas_df = insert_deltas(_make_counts_df(spark, ("web", "en", "v1", 5)))
    with pytest.raises(PySparkException):
        rollup.commit(
            deltas_df.withColumn("tokens", F.raise_error("lost").cast("bigint")), "a"
        )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(token_rollup, "move", None)
        rollup.commit(deltas_df, "a")
    assert _collect_totals(rollup) == []
    assert rollup.commit(deltas_df, "a")
    assert _collect_totals(rollup) == [("web", "en", "v1", 1, 5)]


def test_counts_tokens_for_edge_case_texts_and_empty_input(spark, rollup, library):
    codec = BytePairCodec(spark)
    assert rollup.commit(
        insert_deltas(count_tokens(make_numbered_documents(spark, []), codec)),
        "nothing",
    )
    assert _collect_totals(rollup) == []
    docs = with_conflicting_columns(make_numbered_documents(spark, EDGE_CASE_TEXTS))
    rollup.commit(insert_deltas(count_tokens(docs, codec)), "odd")
    expected_token_count = sum(
        len(library.encode(text or "")) for text in EDGE_CASE_TEXTS
    )
    assert _collect_totals(rollup) == [
        (None, None, "byte_bpe_50k", len(EDGE_CASE_TEXTS), expected_token_count)
    ]


def test_add_token_totals_is_idempotent(spark, tiny_data, tmp_path, library):
    expected = Counter()
    for row in read_rows(f"{tiny_data}/documents.parquet"):
        expected[row["source"], row["lang"]] += len(library.encode(row["text"]))
    for _ in range(2):
        totals = jobs.add_token_totals(
            spark, tiny_data, str(tmp_path), "crawl"
        ).collect()
        assert {(row.source, row.lang): row.tokens for row in totals} == expected
