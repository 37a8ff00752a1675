import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from featurelab.llm import jobs
from featurelab.llm.key_tables import BloomFilter
from featurelab.llm.suffix_tree import SuffixTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows, collect_sorted_rows

END_TOKEN = " "


def _tokens(text):
    return (*split_words(text), END_TOKEN)


class ReferenceSuffixTree:
    """Pure-Python reference for ``SuffixTree``, using dictionaries keyed by word tuples."""

    def __init__(self, texts, depth=3):
        self.counts = Counter(
            tokens[start:end]
            for tokens in map(_tokens, texts)
            for start in range(len(tokens))
            for end in range(start + 1, min(start + depth + 1, len(tokens)) + 1)
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.counts[()], self.distinct = sum(unigram_counts), len(unigram_counts)
        self.listed = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= 3:
                self.listed[ngram[:-1]].append(ngram[-1])
        retained_contexts = [
            ctx
            for ctx, successors in self.listed.items()
            if self.divergence(ctx) >= len(successors)
        ]
        self.states = {
            context[start:]
            for context in retained_contexts
            for start in range(len(context))
        }
        self.probability = cache(self.probability)

    def divergence(self, context):
        context_counts, parent_counts = (
            [self.counts[*state, token] for token in self.listed[context]]
            for state in (context, context[1:])
        )
        total = self.counts[context]
        parent_total = self.counts[context[1:]]
        outcomes = [
            *zip(context_counts, parent_counts),
            (total - sum(context_counts), parent_total - sum(parent_counts)),
        ]
        return sum(a * math.log(a / total * parent_total / b) for a, b in outcomes if a)

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.1) / (
                self.counts[()] + 0.1 * (self.distinct + 1)
            )
        if context not in self.states:
            return self.probability(context[1:], token)
        if token in self.listed[context]:
            return (self.counts[*context, token] - 0.75) / self.counts[context]
        remaining_mass, parent_remaining_mass = (
            1
            - sum(
                self.probability(state, successor) for successor in self.listed[context]
            )
            for state in (context, context[1:])
        )
        return (
            remaining_mass
            / parent_remaining_mass
            * self.probability(context[1:], token)
        )

    def row(self, doc_id, text):
        tokens = _tokens(text)
        scores = (
            sum(
                math.log10(self.probability(tokens[max(n - depth, 0) : n], token))
                for n, token in enumerate(tokens)
            )
            for depth in (0, 3)
        )
        return (
            doc_id,
            len(tokens),
            sum((token,) in self.counts for token in tokens),
            *scores,
        )


def _generate_sentences(seed, count):
    """Generate synthetic texts where the word before "b c" determines the word after it."""
    rng = random.Random(seed)
    phrases = ["a b c x", "d b c y", "e", "f g", "g", *(f"rare{n}" for n in range(300))]
    weights = [60] * 5 + [0.1] * 300
    return [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(30)))
        for _ in range(count)
    ]


TRAINING_TEXTS = [*_generate_sentences(0, 150), None, ""]


@pytest.fixture(scope="module")
def tree(spark):
    return SuffixTree.fit(
        with_conflicting_columns(make_numbered_documents(spark, TRAINING_TEXTS))
    )


def test_scores_match_reference_implementation(spark, tree):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = [*TRAINING_TEXTS, *_generate_sentences(1, 40), *EDGE_CASE_TEXTS]
    length_counts = Counter(map(len, reference.states))
    assert tree.states_by_length == [
        length_counts[1],
        length_counts[2],
        length_counts[3],
    ]
    assert 0 < len(reference.states) < len(reference.listed)
    expected = [pytest.approx(reference.row(n, text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            tree.score(with_conflicting_columns(make_numbered_documents(spark, texts)))
        )
        == expected
    )


def test_retains_ngrams_at_min_count_in_large_corpus(spark):
    # Add synthetic filler so each phrase accounts for less than a millionth of the corpus.
    training_texts = ["e " * 10_000] * 301 + ["p q r s", "v q r w"] * 3 + ["t u"] * 2
    reference = ReferenceSuffixTree(training_texts)
    texts = ["p q r s", "e p q r e", "t u", "e e e e"]
    model = SuffixTree.fit(make_numbered_documents(spark, training_texts))
    assert ("p", "q", "r") in reference.states
    expected = [pytest.approx(reference.row(n, text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(model.score(make_numbered_documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 40])
def test_scores_are_independent_of_broadcast_limit(spark, tree, broadcast_rows):
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    texts = [*TRAINING_TEXTS, *_generate_sentences(1, 40), *EDGE_CASE_TEXTS]
    expected = [pytest.approx(reference.row(n, text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(
            tree.score(make_numbered_documents(spark, texts), broadcast_rows)
        )
        == expected
    )


def test_saturated_bloom_filters_do_not_affect_scores(spark, monkeypatch):
    empty_filter = BloomFilter.of(spark.range(0).toDF("key"))
    monkeypatch.setattr(
        BloomFilter, "of", lambda df: BloomFilter(np.invert(empty_filter.words))
    )
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    docs = make_numbered_documents(spark, TRAINING_TEXTS)
    expected = [
        pytest.approx(reference.row(n, text)) for n, text in enumerate(TRAINING_TEXTS)
    ]
    assert collect_sorted_rows(SuffixTree.fit(docs).score(docs, 40)) == expected


def test_probabilities_sum_to_one_for_every_state():
    reference = ReferenceSuffixTree(TRAINING_TEXTS)
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        "unseen"
    ]
    for state in reference.states:
        assert sum(
            reference.probability(state, token) for token in vocabulary
        ) == pytest.approx(1)


def test_scoring_uses_longest_matching_context(spark, tree):
    likely_row, unlikely_row = collect_sorted_rows(
        tree.score(
            make_numbered_documents(spark, ["a b c x d b c y", "a b c y d b c x"])
        )
    )
    assert likely_row[3] == pytest.approx(unlikely_row[3])
    assert likely_row[4] > unlikely_row[4] + 4


def test_score_documents_computes_exact_baseline_and_outperforms_it_on_holdout(
    spark, small_data
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_rows(f"{small_data}/documents.parquet")
    }
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    reference = ReferenceSuffixTree(
        [text for n, text in texts.items() if n not in held_out_ids], depth=0
    )
    rows = jobs.score_documents(spark, small_data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.counts[()],
        )
        if row.doc_id % 4 == 0:
            expected = reference.row(row.doc_id, texts[row.doc_id])[1:4]
            assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
                expected
            )
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.7 * len(
        held_out_ids
    )


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, tree):
    rows = [(None, "rare1 e"), (None, "zzz"), (4, "rare2"), (4, "rare2")]
    expected = [
        pytest.approx(ReferenceSuffixTree(TRAINING_TEXTS).row(*rows[n]))
        for n in (1, 0, 2, 3)
    ]
    assert (
        collect_sorted_rows(tree.score(documents(spark, rows)), "doc_id", "n_tokens")
        == expected
    )


def test_fit_and_score_handle_empty_input(spark, tree):
    assert collect_sorted_rows(tree.score(make_numbered_documents(spark, []))) == []
    empty_model = SuffixTree.fit(make_numbered_documents(spark, []))
    assert collect_sorted_rows(
        empty_model.score(make_numbered_documents(spark, ["a b"]))
    ) == [(0, 3, 0, 0, 0)]
