"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of its frequent n-grams. The filters share their hash functions and
are stored side by side, one bit per language in each slot, so the AND of an n-gram's slots is the
set of all languages that contain it. The predicted language is the one with the most hits, after
correcting for its filter's false positive rate.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import lengths_to_offsets
from featurelab.llm.arrow_text import decode_code_points, flatten_bytes, iter_chunks
from featurelab.llm.expressions import sanitized_text
from featurelab.llm.packed_counts import SCATTER, choose_bucket_count, count_keys
from featurelab.runtime.bounded import collect_bounded
from featurelab.runtime.session import limit_arrow_batches
from featurelab.runtime.storage import working_tables

UNDETERMINED = "und"
_LANGUAGE_BITS = 8
MAX_LANGUAGES = 2**_LANGUAGE_BITS
_NUM_HASHES = 3
_SLOTS_PER_NGRAM = 10
_CHUNK_BYTES = 2**17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all ``languages``, which are sorted by descending training text size.

    Language ``n`` is bit ``n % 8`` of row ``n // 8`` of ``slices``, which has a column per slot.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray
    orders: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        orders: Sequence[int] = (2, 3, 4),
        min_freq: float = 1e-5,
        min_freq_ratio: float = 0.1,
    ) -> LanguageFilters:
        """Fit the filters on the full ``text`` of every row whose ``lang`` is not null.

        An n-gram needs a relative frequency of at least ``min_freq`` in a language, which bounds the
        filter size for any corpus (128 kB by default). That frequency must also be at least
        ``min_freq_ratio`` times its highest in any language, so that quotations and mislabelled rows
        do not saturate the filters. More than ``MAX_LANGUAGES`` distinct labels raise an error.
        """
        orders = tuple(orders)
        labelled_df = docs.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), _padded_text().alias("text")
        )
        sizes = labelled_df.groupBy("lang").agg(
            F.sum(F.octet_length("text")).alias("bytes")
        )
        sizes = collect_bounded(sizes, MAX_LANGUAGES, "languages")
        languages = [
            row["lang"] for row in sorted(sizes, key=lambda r: (-r["bytes"], r["lang"]))
        ]
        lang_to_id = {language: lang_id for lang_id, language in enumerate(languages)}
        num_slots = 2 ** math.ceil(math.log2(_SLOTS_PER_NGRAM / min_freq))

        def build_ngram_keys(chunk: pa.RecordBatch) -> np.ndarray:
            lang_ids = np.array(
                [lang_to_id[name] for name in chunk["lang"].to_pylist()], np.uint64
            )
            ngrams = _grams(chunk["text"], orders)
            return np.concatenate(
                [
                    hashes << _LANGUAGE_BITS | lang_ids[row_idx]
                    for row_idx, hashes in ngrams
                ]
            )

        def build_filter(ngrams: pa.Table) -> pa.Table:
            bits = np.zeros(num_slots, bool)
            for slots in _iter_hash_slots(
                ngrams["gram"].to_numpy().astype(np.uint64), num_slots
            ):
                bits[slots] = True
            language = ngrams["language"].slice(0, 1)
            return pa.table(
                {"language": language, "bits": [np.packbits(bits).tobytes()]}
            )

        num_buckets = choose_bucket_count(
            docs.sparkSession, sum(row["bytes"] for row in sizes)
        )
        with working_tables(docs.sparkSession, "language_grams") as materialize:
            counts = materialize(
                count_keys(
                    labelled_df, build_ngram_keys, num_buckets, chunk_size=_CHUNK_BYTES
                )
            )
            by_language = _select_frequent_ngrams(
                counts, min_freq, min_freq_ratio
            ).groupBy("language")
            filters = by_language.applyInArrow(
                build_filter, "language bigint, bits binary"
            )
            filters = collect_bounded(filters, MAX_LANGUAGES, "language filters")

        slices = np.zeros((math.ceil(len(languages) / 8), num_slots), np.uint8)
        fp_rates = np.zeros(len(languages))
        for row in filters:
            lang_id, bits = row["language"], np.unpackbits(
                np.frombuffer(row["bits"], np.uint8)
            )
            slices[lang_id // 8] |= bits << lang_id % 8
            fp_rates[lang_id] = bits.mean() ** _NUM_HASHES
        return cls(languages, slices, fp_rates, orders)

    def identify(self, spark: SparkSession) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed only from ``text``.

        The score estimates the fraction of the text's n-grams that the language contains. Ties go
        to the language with more training text. A text that is null or has no letters is ``und``
        with score 0, as is every text if the model has no languages.
        """
        limit_arrow_batches(spark)
        broadcast_state = spark.sparkContext.broadcast(vars(self))

        def predict_batch(texts: pa.Array) -> pa.Array:
            filters = LanguageFilters(**broadcast_state.value)
            chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            fields = map(
                np.concatenate,
                zip(*(filters._decide(chunk["text"]) for chunk in chunks)),
            )
            return pa.StructArray.from_arrays(list(fields), ["lang_pred", "score"])

        return F.arrow_udf(predict_batch, "struct<lang_pred: string, score: double>")(
            _padded_text()
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the two fields of ``identify`` on every row, including duplicates."""
        prediction = self.identify(docs.sparkSession)
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def _decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        mask_counts = np.zeros((len(self.slices), len(texts) * 256), np.int64)
        for row_idx, hashes in _grams(texts, self.orders):
            probes = list(_iter_hash_slots(hashes, self.slices.shape[1]))
            for counts, masks in zip(mask_counts, self.slices):
                hit_masks = np.bitwise_and.reduce(
                    [masks.take(slots) for slots in probes]
                )
                counts += np.bincount(row_idx * 256 + hit_masks, minlength=len(counts))
        mask_counts = mask_counts.reshape(len(self.slices), len(texts), 256)
        hits = np.hstack(mask_counts @ _BYTE_TO_BITS)[:, : len(self.languages)]
        totals = mask_counts[0].sum(axis=1)

        fp_rates = self.false_positive_rates
        scores = (
            (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates)
        ).clip(0, 1)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return np.where(totals > 0, predictions, UNDETERMINED), scores.max(axis=1)


def _padded_text() -> Column:
    return F.concat(F.lit(" "), sanitized_text(), F.lit(" "))


def _select_frequent_ngrams(
    counts: DataFrame, min_freq: float, min_freq_ratio: float
) -> DataFrame:
    counts = counts.select(
        F.shiftrightunsigned("key", _LANGUAGE_BITS).alias("gram"),
        F.pmod("key", F.lit(MAX_LANGUAGES)).alias("language"),
        "count",
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= min_freq)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_freq_ratio * F.col("highest"))
        .select("language", "gram")
    )


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of padded texts, and the row index of each.

    Each run of separators collapses to a single 0. Unicode marks count as part of a word, but a
    text with no letters produces no output.
    """
    text_bytes, offsets = flatten_bytes(texts)
    code_points, starts = decode_code_points(text_bytes)
    offsets = np.searchsorted(starts, offsets)
    char_counts = np.bincount(code_points)
    lowercase_map = np.zeros(len(char_counts), np.uint64)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    symbols = lowercase_map.take(code_points)
    keep_mask = symbols > 0
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    return symbols[keep_mask], np.repeat(
        np.arange(len(texts)), np.diff(lengths_to_offsets(keep_mask)[offsets])
    )


def _grams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram row indices and hashes for each order, leaving spare bits for a language id."""
    symbols, row_idx = _normalize_letters(texts)
    hashes = np.full(len(symbols) + 1, SCATTER)
    for order in range(1, max(orders) + 1):
        hashes = (hashes[:-1] ^ symbols[order - 1 :]) * SCATTER
        if order in orders:
            same_row = row_idx[: len(hashes)] == row_idx[order - 1 :]
            yield row_idx[order - 1 :][same_row], hashes[same_row] >> _LANGUAGE_BITS


def _iter_hash_slots(hashes: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    for _ in range(_NUM_HASHES):
        hashes = hashes * SCATTER
        yield (hashes >> 65 - num_slots.bit_length()).view(np.int64)
