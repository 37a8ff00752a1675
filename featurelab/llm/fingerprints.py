"""Document fingerprints using one-permutation MinHash, as shuffle-free column expressions.

Each word shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum
hash. An empty bin is filled from the first non-empty bin in its own random probe sequence (optimal
densification; Shrivastava, 2017). Only a few low bits of each bin are stored, and similarity
estimates correct for the resulting collisions (b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED
from featurelab.llm.expressions import bind_once, words
from featurelab.runtime.bounded import nested_literal

_LISTED_PROBES = 24


@dataclass(frozen=True)
class MinHasher:
    """Computes fingerprints of ``bins * bits`` bits over lowercased ``width``-word shingles.

    A text with fewer than ``width`` words is treated as a single shingle, so null, empty and blank
    texts share one fingerprint, distinct from that of any other text. A fingerprint depends only
    on the text and these settings, regardless of text length.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two that fills at least 64 bits")

    def fingerprint(self, text: Column) -> Column:
        """Return the text's fingerprint, packed into an array of bigints. Never returns null."""
        minima = self._bin_minima(bind_once(words(F.lower(text)), self._shingle_hashes))
        return bind_once(bind_once(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints."""
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_differing_bins(x: Column, y: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(x.bitwiseXOR(y), n) for n in range(self.bits)
            )
            diff_bits = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return F.bit_count(
                diff_bits.bitwiseAND(low_bit_mask) if self.bits > 1 else diff_bits
            )

        counts = F.zip_with(left, right, count_differing_bins)
        mismatches = F.aggregate(counts, F.lit(0), lambda total, count: total + count)
        random_mismatch_prob = 1 - 0.5**self.bits
        estimate = 1 - mismatches / (self.bins * random_mismatch_prob)
        return bind_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    @property
    def _bin_shift(self) -> int:
        return 64 - self.bins.bit_length()

    def _shingle_hashes(self, all_words: Column) -> Column:
        """Hash each shingle to a non-negative value, so that sorting by hash also sorts by bin."""

        def hash_shingle(start: Column) -> Column:
            shingle = F.slice(all_words, start, self.width)
            return F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), shingle), 1)

        count = F.greatest(F.size(all_words) - (self.width - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), count), hash_shingle)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if the bin is empty.

        Each bin's largest possible value is sorted in with the hashes as an end-of-bin sentinel.
        """
        mask = 2**self._bin_shift - 1
        sentinels = nested_literal(
            [n << self._bin_shift | mask for n in range(self.bins)], "array<bigint>"
        )

        def is_sentinel(value: Column) -> Column:
            return value.bitwiseAND(mask) == mask

        def get_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, n: (n == 0) | is_sentinel(F.get(ordered, n - 1))
            )

        first_values = bind_once(
            F.sort_array(F.concat(hashes, sentinels)), get_first_per_bin
        )
        return F.transform(
            first_values, lambda value: F.when(~is_sentinel(value), value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        The first probes are precomputed. The rest of the sequence ranks all bins by hash, so the
        fallback is one scan of the non-empty bins, which is cheap exactly when probing is slow.
        """
        rng = random.Random(self.seed)
        probes = [
            rng.choices(range(self.bins), k=_LISTED_PROBES) for _ in range(self.bins)
        ]

        def fill_empty_bins(non_empty: Column) -> Column:
            def get_bin_value(bin_probes: Column, bin_index: Column) -> Column:
                def rank_donor(donor: Column) -> Column:
                    return F.struct(
                        F.xxhash64(bin_index, F.shiftright(donor, self._bin_shift)),
                        donor,
                    )

                probed = (
                    minima[bin_probes[attempt]] for attempt in range(_LISTED_PROBES)
                )
                fallback = F.array_min(F.transform(non_empty, rank_donor)).cast(
                    "struct<r:bigint,v:bigint>"
                )
                # Rehash per bin so that bins filled from the same donor store independent bits.
                fill_value = F.xxhash64(F.coalesce(*probed, fallback["v"]), bin_index)
                return F.coalesce(minima[bin_index], fill_value)

            return F.transform(
                nested_literal(probes, "array<array<int>>"), get_bin_value
            )

        return bind_once(F.array_compact(minima), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, value: Column) -> Column:
            return F.shiftleft(acc, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def pack_long(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, bins_per_long),
                F.lit(0).cast("bigint"),
                append_bits,
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)), pack_long
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))
