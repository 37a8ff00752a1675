import random
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from featurelab.llm import jaccard_join, jobs, sql
from featurelab.llm.components import find_connected_components
from featurelab.llm.jaccard_join import near_duplicates
from featurelab.llm.prefix_signatures import PrefixScheme
from featurelab.runtime.bounded import create_local_df
from featurelab.runtime.storage import working_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def _shingles(text):
    words = split_words(text)
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def _brute_force_components(texts, threshold_percent=80):
    shingle_sets, roots = list(map(_shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b))
            >= threshold_percent * (len(a) + len(b) - overlap)
        ):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles), root)
        for doc_id, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def _make_near_duplicates(seed, num_words, num_texts):
    """Generate chains of near-duplicates, each made by editing a few words of an earlier text."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    while len(texts) < num_texts:
        words = list(rng.choice([texts[0], rng.choice(texts)]))
        for _ in range(rng.randint(0, 1 + num_words // 40)):
            pos = rng.choice([len(words) - 1, rng.randrange(len(words))])
            words[pos : pos + 1] = rng.choices(["new", "word", words[pos]], k=2)
        texts.append(words)
    return list(map(" ".join, texts))


def test_job_matches_reference_sql(spark, small_data):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS_SQL, small_data)
    assert_same_table(jobs.group_near_duplicates(spark, small_data), expected)


@pytest.mark.parametrize(
    ("scheme", "tile_shingles"),
    [
        (PrefixScheme(), 2**19),
        (PrefixScheme(80, (2, 5)), 6_000),
        (PrefixScheme(60), 2**30),
    ],
)
def test_components_match_brute_force(spark, scheme, tile_shingles):
    cluster_specs = [(6, 25), (12, 40), (35, 60), (70, 150), (140, 60), (600, 12)]
    texts = [
        text
        for seed, spec in enumerate(cluster_specs)
        for text in _make_near_duplicates(seed, *spec)
    ]
    texts += [
        generate_text(9, 90) + " " + generate_text(100 + n, 9 + n % 8)
        for n in range(60)
    ]
    random.Random(0).shuffle(texts)
    result = near_duplicates(
        make_numbered_documents(spark, texts), scheme, 5, 20_000, tile_shingles
    )
    assert collect_sorted_rows(
        result.documents[RESULT_COLUMNS]
    ) == _brute_force_components(texts, scheme.percent)

    links = result.links.collect()
    assert len(links) < 2 * len(texts)
    for left_id, right_id, jaccard in links:
        a = _shingles(texts[left_id])
        b = _shingles(texts[right_id])
        assert jaccard == pytest.approx(len(a & b) / len(a | b))


@pytest.mark.parametrize(
    ("scheme", "tile_shingles"),
    [(PrefixScheme(), 2**19), (PrefixScheme(70, (2, 5)), 16_000)],
)
def test_link_counts_match_brute_force(spark, scheme, tile_shingles):
    cluster_specs = [(12, 40), (70, 120), (300, 20)]
    texts = [
        text
        for seed, spec in enumerate(cluster_specs)
        for text in _make_near_duplicates(seed, *spec)
    ]
    texts += [*texts[::9], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    expected = [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(map(_shingles, texts)), 2):
        if (
            a
            and b
            and 100 * (overlap := len(a & b))
            >= scheme.percent * (len(a) + len(b) - overlap)
        ):
            expected[i] += 1
            expected[j] += 1
    docs = with_conflicting_columns(make_numbered_documents(spark, texts))
    result = near_duplicates(
        docs, scheme, tile_shingles=tile_shingles, count_links=True
    )
    assert collect_sorted_rows(result.documents["doc_id", "n_links"]) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_similar_sets_share_a_signature_after_size_filtering(percent):
    rng = np.random.default_rng(percent)
    scheme = PrefixScheme(percent)
    for _ in range(1_500):
        num_shared = int(rng.choice([1, 2, 4, 8, 13, 30, 60, 200])) + rng.integers(3)
        num_unshared = num_shared * (100 - percent) // percent
        tokens = rng.integers(0, 2**64, num_shared + num_unshared, np.uint64)
        levels = rng.choice([1, 2, 5, 12], len(tokens), p=rng.dirichlet([0.3] * 4))
        if rng.random() < 0.5:
            levels = np.sort(levels)[::-1]
        split_index = num_shared + rng.integers(num_unshared + 1)
        index_sets = [
            np.arange(split_index),
            np.r_[:num_shared, split_index : len(tokens)],
        ]

        eligible_signatures = []
        for indices, other_indices in (index_sets, index_sets[::-1]):
            indices = indices[np.argsort(tokens[indices])]
            signatures, max_match_sizes = scheme.signatures(
                tokens[indices], levels[indices], len(indices)
            )
            eligible_signatures.append(
                set(signatures[max_match_sizes >= len(other_indices)])
            )
        assert eligible_signatures[0] & eligible_signatures[1]


def test_frequent_tokens_are_indexed_only_in_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**64, 100, np.uint64))
    levels = np.array([1] * 3 + [6] * 97)
    signatures, _ = PrefixScheme().signatures(tokens, levels, 100)
    assert set(signatures) & set(tokens) == set(tokens[:3])
    assert len(signatures) >= 21


def test_handles_edge_case_texts_and_pair_at_exact_threshold(spark):
    words = [f"w{n}" for n in range(14)]
    boundary_texts = [" ".join(words), " ".join(words[:12]), " ".join(words[3:])]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    docs = with_conflicting_columns(make_numbered_documents(spark, texts))
    actual = collect_sorted_rows(near_duplicates(docs).documents[RESULT_COLUMNS])
    assert actual[:3] == [(0, 10, 0), (1, 8, 0), (2, 7, 2)]
    assert actual == _brute_force_components(texts)


def test_deduplicates_rows_by_doc_id(spark):
    rows = [
        (None, "a b"),
        (2**40, "a b"),
        (2**40, "a b"),
        (-5, "A b"),
        (7, "c"),
        (7, "d"),
    ]
    result_df = near_duplicates(documents(spark, rows)).documents[RESULT_COLUMNS]
    assert collect_sorted_rows(result_df) == [(-5, 1, -5), (7, 1, 7), (2**40, 1, -5)]


def test_skewed_doc_id_is_deduplicated_before_computing_signatures(spark, monkeypatch):
    captured_rows = []
    original_signed_sets = jaccard_join.signed_sets

    def spy_signed_sets(texts_df, *args):
        captured_rows.extend(collect_sorted_rows(texts_df["doc_id", "text"]))
        return original_signed_sets(texts_df, *args)

    monkeypatch.setattr(jaccard_join, "signed_sets", spy_signed_sets)
    versions = [f"version {n % 50}" for n in range(3_000)]
    expected_text = min(versions, key=lambda text: sha256(text.encode()).digest())
    result = near_duplicates(
        documents(spark, [*((1, text) for text in versions), (2, expected_text)])
    )
    assert captured_rows == [(1, expected_text), (2, expected_text)]
    assert collect_sorted_rows(result.documents[RESULT_COLUMNS]) == [
        (1, 1, 1),
        (2, 1, 1),
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_groups(spark, count_links):
    result = near_duplicates(documents(spark, []), count_links=count_links)
    assert (result.documents.count(), result.links.count()) == (0, 0)


def test_connected_components_converge_quickly_on_long_chain(spark):
    nodes = random.Random(0).sample(range(10, 510), 500)
    edges = create_local_df(
        spark, [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (3, 3)], "a long, b long"
    )
    materialized_dfs = []
    with working_tables(spark, "chain") as materialize:
        actual = collect_sorted_rows(
            find_connected_components(
                edges, lambda df: materialized_dfs.append(df) or materialize(df)
            )
        )
    assert actual == [(2, 1), *((node, 10) for node in range(11, 510))]
    assert len(materialized_dfs) <= 2 * 16
