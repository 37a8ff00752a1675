"""Tokenization and token id encoding for model input."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import (
    enumerate_elements,
    from_matrix,
    lengths_to_offsets,
    get_list_offsets,
)
from featurelab.runtime.bounded import nested_literal

# A run of letters, marks, digits and underscores, or any other single non-whitespace character.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+|[^\p{Z}\t-\r]"

# Every vocabulary starts with the padding token, followed by the out-of-vocabulary token.
SPECIAL_TOKENS = ("<PAD>", "<UNK>")
PAD_ID, UNKNOWN_ID = 0, 1
SEQUENCE_LENGTH = 50


def tokenize(text: Column, *, lower: bool = True) -> Column:
    """Split text into word and punctuation tokens, in order; null text gives an empty array."""
    text = F.coalesce(F.lower(text) if lower else text, F.lit(""))
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_count(text: Column) -> Column:
    """Count the tokens in the text without lowercasing it."""
    return F.size(tokenize(text, lower=False))


def _shared(value: object) -> Broadcast:
    """Broadcast a value. Workers cache it, so an index in it builds its hash table only once."""
    return SparkSession.active().sparkContext.broadcast(value)


def _lookup_token_indices(lists: pa.Array, vocab: pd.Index) -> np.ndarray:
    """Return the index in ``vocab`` of each flattened token, or -1 if it is not found."""
    encoded = lists.flatten().dictionary_encode(null_encoding="encode")
    unique_tokens = pd.Index(encoded.dictionary.to_numpy(zero_copy_only=False), object)
    return vocab.get_indexer(unique_tokens)[encoded.indices.to_numpy()]


def encode_tokens(
    tokens: Column, vocab: Sequence[str], length: int = SEQUENCE_LENGTH
) -> Column:
    """Encode tokens as ``vocab`` ids, truncated or right-padded to ``length``.

    A hash lookup per Arrow batch avoids an explode, a join and a shuffle.
    """
    vocab_bc = _shared(pd.Index(vocab, object))

    def encode(lists: pa.Array) -> pa.Array:
        ids = _lookup_token_indices(lists, vocab_bc.value)
        ids[ids < 0] = UNKNOWN_ID
        sequences = np.full((len(lists), length), PAD_ID, np.int32)
        sequences[enumerate_elements(np.diff(get_list_offsets(lists)))] = ids
        return from_matrix(sequences)

    return F.arrow_udf(encode, "array<int>")(F.slice(tokens, 1, length))


def count_unknown(tokens: Column, vocab: Sequence[str]) -> Column:
    """Count the out-of-vocabulary tokens in the full, untruncated array."""
    vocab_bc = _shared(pd.Index(vocab, object))

    def count(lists: pa.Array) -> pa.Array:
        unknown_cumsum = lengths_to_offsets(
            _lookup_token_indices(lists, vocab_bc.value) < 0
        )
        return pa.array(np.diff(unknown_cumsum[get_list_offsets(lists)]), pa.int32())

    return F.arrow_udf(count, "int")(tokens)


def decode_ids(ids: Column, vocab: Sequence[str]) -> Column:
    """Decode an array of ids to tokens; ids outside the vocabulary become null."""
    vocab_array = nested_literal(list(vocab), "array<string>")
    return F.transform(ids, lambda token_id: F.get(vocab_array, token_id))


def sum_ngram_weights(tokens: Column, ngrams: pa.Array, weights: pa.Array) -> Column:
    """Sum each row's unigram and bigram weights. Bigrams in ``ngrams`` are space-separated."""
    ngram_tokens = pc.split_pattern(ngrams, " ", max_splits=1)
    vocab = pd.Index(ngram_tokens.flatten().unique().to_pylist(), object)
    base = len(vocab) + 1

    def ngram_key(first: np.ndarray | int, last: np.ndarray) -> np.ndarray:
        """Encode a pair of ``vocab`` indices as one integer; unigrams use -1 for ``first``."""
        return (first + 1) * base + last + 1

    indices = _lookup_token_indices(ngram_tokens, vocab)
    offsets = get_list_offsets(ngram_tokens)
    keys = ngram_key(
        np.where(np.diff(offsets) > 1, indices[offsets[:-1]], -1),
        indices[offsets[1:] - 1],
    )
    lookup_bc = _shared((vocab, pd.Index(keys), np.append(weights.fill_null(0), 0.0)))

    def score(lists: pa.Array) -> pa.Array:
        vocab_index, key_index, ngram_weights = lookup_bc.value
        ids = _lookup_token_indices(lists, vocab_index)
        row, pos = enumerate_elements(np.diff(get_list_offsets(lists)))
        bigram_ends = np.flatnonzero((pos > 0) & (np.roll(ids, 1) >= 0))
        query_keys = np.append(
            ngram_key(-1, ids), ngram_key(ids[bigram_ends - 1], ids[bigram_ends])
        )
        matched_weights = ngram_weights[key_index.get_indexer(query_keys)]
        totals = np.bincount(
            np.append(row, row[bigram_ends]), matched_weights, len(lists)
        )
        return pa.array(totals, pa.float64())

    return F.arrow_udf(score, "double")(tokens)
