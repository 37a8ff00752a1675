import hashlib
import os
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from featurelab.llm import jobs
from featurelab.llm.byte_pairs import DEFAULT_VOCABULARY, BytePairCodec
from featurelab.llm.token_automaton import TokenAutomaton
from featurelab.runtime.bounded import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}")


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark)


def _assert_matches_reference_tokenizer(spark, codec, tokenizer, texts):
    rows = collect_sorted_rows(
        codec.round_trip(make_numbered_documents(spark, texts), keep=["doc_id"])
    )
    for text, (_, ids, decoded) in zip(texts, rows, strict=True):
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(
            text[:200]
        )
        assert decoded == (text or "")


def _apply_merges_in_order(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        merged = []
        for token in tokens:
            if merged and (merged[-1], token) == pair:
                merged[-1] += token
            else:
                merged.append(token)
        tokens = merged
    return tokens


def test_job_matches_reference_tokenizer(spark, small_data, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for row in read_rows(f"{small_data}/documents.parquet"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert collect_sorted_rows(jobs.encode_documents(spark, small_data)) == sorted(
        expected
    )


def test_round_trips_edge_cases_contractions_whitespace_and_added_tokens(
    spark, codec, library
):
    rng = random.Random(0)
    fragments = [*"'''   \n\t \x1c\x85stmdaS1²!é中😀́﻿", "re", "ve", "ll", "the"]
    fragments += ["<|endoftext|>", "<|endof", "text|>", "=" * 70]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6_000)]
    long_words = [
        "".join(rng.choices("aeinrst", k=length)) for length in (255, 256, 257, 5_000)
    ]
    _assert_matches_reference_tokenizer(
        spark, codec, library, [*EDGE_CASE_TEXTS, *texts, *long_words]
    )


def test_round_trips_shuffled_vocabulary_and_all_unicode_planes(spark, codec, library):
    ids = random.Random(1).sample(range(50_257), 50_257)
    texts = [library.decode(ids[n : n + 50], False) for n in range(0, len(ids), 50)]
    code_points = [n for n in range(0, 0x110000, 37) if not 0xD800 <= n < 0xE000]
    _assert_matches_reference_tokenizer(
        spark, codec, library, [*texts, "'s".join(map(chr, code_points))]
    )


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[: rng.randint(2, len(tokens))], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = [*(bytes([byte]) for byte in range(256)), *tokens[2:]]
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    automaton = TokenAutomaton.compile(token_to_id, merges)

    for left, right in product(tokens, repeat=2):
        if all(
            _apply_merges_in_order(token, merges) == [token] for token in (left, right)
        ):
            is_canonical_pair = _apply_merges_in_order(left + right, merges) == [
                left,
                right,
            ]
            assert (
                automaton.has_arc(
                    automaton.target_of[token_to_id[left]], token_to_id[right]
                )
                == is_canonical_pair
            )

    words = [
        bytes(word) for length in range(1, 9) for word in product(b"ab", repeat=length)
    ]
    words.append(bytes(rng.choices(b"aab", k=600)))
    content = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    token_ids, token_offsets = automaton.encode(content, offsets)
    for word, start, end in zip(words, token_offsets, token_offsets[1:]):
        assert [
            vocabulary[token_id] for token_id in token_ids[start:end]
        ] == _apply_merges_in_order(word, merges)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=6) for _ in range(2_000)
    ]
    edge_cases = [[], None, [None, -1, 64]]
    ids_df = create_local_df(
        spark, enumerate(id_lists + edge_cases), "n int, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "",
        "a",
    ]
    assert [
        text for _, text in collect_sorted_rows(codec.decode(ids_df, keep=["n"]))
    ] == expected


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark, codec):
    docs = with_conflicting_columns(documents(spark, [(None, "Hello world")] * 2))
    assert [(r.ids, r["a.b"]) for r in codec.encode(docs).collect()] == [
        ([15496, 995], "mine")
    ] * 2
    assert [row.n_tokens for row in codec.count(docs).collect()] == [2, 2]
    assert codec.round_trip(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
