"""Encode and decode documents with a pretrained byte-level BPE vocabulary.

The merges are compiled once into a ``TokenAutomaton``. Its tables depend only on the vocabulary
(about 30 MB for 50,000 tokens) and are broadcast; the documents are never shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import get_list_offsets
from featurelab.llm.arrow_text import add_columns, to_binary_array, flatten_bytes
from featurelab.llm.expressions import sanitized_text
from featurelab.llm.token_automaton import TokenAutomaton
from featurelab.llm.word_splitting import character_classes, find_word_starts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


class BytePairCodec:
    """Byte-level BPE codec whose output matches the ``tokenizers`` library for the same file.

    No special tokens, truncation or padding are applied. An added token that appears in the text
    is encoded as its id, and null text is treated as empty. Each method returns one row per input
    row: the ``keep`` columns (all by default), followed by the result columns, which replace any
    columns of the same name.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Load the tokenizer JSON at ``path``, or the default vocabulary in ``TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.name = file.stem
        self._tables = spark.sparkContext.broadcast(
            _compile_tokenizer(file.read_bytes())
        )

    def encode(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``ids``, the token ids of the full ``text``."""

        def encode_batch(codec: _BatchCodec, texts: pa.Array) -> list[pa.Array]:
            return [codec.encode(texts)]

        return self._apply(docs, sanitized_text(), encode_batch, "ids array<int>", keep)

    def count(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``n_tokens``, without sending the ids back to Spark."""

        def count_batch(codec: _BatchCodec, texts: pa.Array) -> list[pa.Array]:
            return [codec.encode(texts).value_lengths()]

        return self._apply(docs, sanitized_text(), count_batch, "n_tokens bigint", keep)

    def decode(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``decoded``, the text decoded from ``ids``.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def decode_batch(codec: _BatchCodec, ids: pa.Array) -> list[pa.Array]:
            return [codec.decode(ids)]

        return self._apply(df, F.col("ids"), decode_batch, "decoded string", keep)

    def round_trip(
        self, docs: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single pass."""

        def round_trip_batch(codec: _BatchCodec, texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return self._apply(
            docs,
            sanitized_text(),
            round_trip_batch,
            "ids array<int>, decoded string",
            keep,
        )

    def _apply(
        self,
        df: DataFrame,
        input_col: Column,
        batch_fn: Callable[[_BatchCodec, pa.Array], list[pa.Array]],
        added: str,
        keep: Sequence[str] | None,
    ) -> DataFrame:
        tables = self._tables
        return add_columns(
            df,
            input_col,
            lambda values: batch_fn(_BatchCodec(**tables.value), values),
            added,
            keep,
        )


class _BatchCodec:
    """Executor-side codec that encodes and decodes Arrow batches."""

    def __init__(
        self,
        automaton: dict[str, np.ndarray],
        labels: pa.Array,
        added: dict[bytes, int],
        classes: np.ndarray,
    ):
        self._automaton = TokenAutomaton(**automaton)
        self._labels = labels
        self._added = added
        self._classes = classes

    def encode(self, texts: pa.Array) -> pa.Array:
        content, offsets = flatten_bytes(texts)
        added = self._find_added_tokens(content, offsets)
        is_start = find_word_starts(
            content, np.append(offsets, added[:, :2]), self._classes
        )
        for start, end, _ in added:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)

        # Encode each distinct word only once. Added tokens follow the words in the lookup array.
        words = to_binary_array(
            content, np.append(starts, len(content))
        ).dictionary_encode()
        tokens, token_offsets = self._automaton.encode(*flatten_bytes(words.dictionary))
        token_lookup = pa.ListArray.from_arrays(
            np.append(token_offsets, len(tokens) + 1 + np.arange(len(added))),
            np.append(tokens, added[:, 2]).astype(np.int32),
        )
        indices = words.indices.to_numpy().copy()
        indices[np.searchsorted(starts, added[:, 0])] = len(
            words.dictionary
        ) + np.arange(len(added))
        word_tokens = token_lookup.take(indices)
        text_offsets = get_list_offsets(word_tokens)[np.searchsorted(starts, offsets)]
        return pa.ListArray.from_arrays(text_offsets, word_tokens.flatten())

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id
        )
        content, offsets = flatten_bytes(self._labels.take(indices))
        texts = to_binary_array(content, offsets[get_list_offsets(ids)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _find_added_tokens(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return ``(start, end, id)`` for each added token found, preferring the longest match."""
        spans = []
        if self._added:
            longest_first = sorted(self._added, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            raw = content.tobytes()
            for start, end in zip(offsets, offsets[1:]):
                matches = pattern.finditer(raw, start, end)
                spans += [(*match.span(), self._added[match[0]]) for match in matches]
        return np.array(spans, np.int64).reshape(-1, 3)


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (256 and up) back to byte values.

    Printable bytes other than the space represent themselves and need no entry.
    """
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def _require_plain_byte_level(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options))
        or config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


@lru_cache(maxsize=2)
def _compile_tokenizer(definition: bytes) -> dict[str, Any]:
    """Build the ``_BatchCodec`` arguments as plain values that any executor can unpickle."""
    config = json.loads(definition)
    alphabet = _byte_alphabet()
    _require_plain_byte_level(config)

    def to_bytes(token: str) -> bytes:
        return token.translate(alphabet).encode("latin-1")

    vocab = {
        to_bytes(token): token_id
        for token, token_id in config["model"]["vocab"].items()
    }
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    automaton = TokenAutomaton.compile(
        vocab, [(to_bytes(left), to_bytes(right)) for left, right in merges]
    )
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    id_to_token = {
        token_id: token for token, token_id in [*vocab.items(), *added.items()]
    }
    labels = pa.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
    )
    classes = character_classes()
    return {
        "automaton": vars(automaton),
        "labels": labels,
        "added": added,
        "classes": classes,
    }
