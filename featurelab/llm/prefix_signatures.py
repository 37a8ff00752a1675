"""Prefix-filter signatures for set similarity joins (Wang et al., 2016).

Any two sufficiently similar sets are guaranteed to share a signature. Tokens are divided into
classes by document frequency and ordered from rare to frequent. A rare token is a signature by
itself. Frequent tokens would produce long posting lists, so class ``k`` is indexed by combinations
of ``k`` tokens, generated within small hash groups to limit their number.

Two sets without a common signature share at most ``k - 1`` tokens of a group, so each additional
token in that group guarantees a mismatch. A set's prefix is extended until it guarantees more
mismatches than the threshold allows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from featurelab.functions.arrow_lists import enumerate_elements


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard similarity of at least ``percent / 100``.

    A token's level is the floor of log2 of the number of sets that contain it. ``class_levels``
    gives the levels at which the classes of pairs, triples and so on begin. It affects only
    performance, never the result.
    """

    percent: int = 80
    class_levels: tuple[int, ...] = (4, 10)

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the threshold must be from 1 to 100 percent")

    def least_overlap(self, size):
        """Return the minimum number of tokens a set of this size shares with any similar set."""
        return -(-size * self.percent // 100)

    def signatures(
        self, tokens: np.ndarray, levels: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the maximum candidate size (reach) of each.

        ``size`` is the full set size, and ``tokens`` holds only the tokens that also occur in other
        sets, in ascending order. The maximum candidate size is the size of the largest set that can
        still be similar if this is the first signature the two sets share.
        """
        arity = 1 + np.searchsorted(self.class_levels, levels, "right")
        is_rare, is_frequent = arity == 1, arity > 1
        min_overlap = self.least_overlap(size)

        rare_tokens = tokens[is_rare][np.argsort(levels[is_rare], kind="stable")]
        parts = [(rare_tokens, len(tokens) - np.arange(len(rare_tokens)))]
        if is_frequent.sum() >= min_overlap:
            # Both sets need the same grouping, so use the smaller size, rounded to a power of two.
            for power in range(min_overlap.bit_length() - 1, size.bit_length()):
                parts += self._combinations(
                    tokens[is_frequent], arity[is_frequent], 2**power, min_overlap
                )
        signatures, max_overlap = map(np.concatenate, zip(*parts))
        in_prefix = max_overlap >= min_overlap
        max_candidate_sizes = (
            max_overlap[in_prefix] * (100 + self.percent) // self.percent - size
        )
        return signatures[in_prefix], max_candidate_sizes

    def _combinations(
        self, tokens: np.ndarray, arity: np.ndarray, min_size: int, min_overlap: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each class's token combinations in the prefix, with their overlap upper bounds."""
        slack_per_group = sum(range(len(self.class_levels) + 1))
        num_groups = (self.least_overlap(min_size) - 1) // slack_per_group
        if num_groups == 0:
            # Use single tokens: sets this small can be similar without sharing a full combination.
            return [(tokens, len(tokens) - np.arange(len(tokens)))]

        group = arity * num_groups + (tokens % np.uint64(num_groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        tokens = tokens[order]
        arity = arity[order]
        group = group[order]
        rank_in_group = np.arange(len(group)) - np.searchsorted(group, group)
        implies_mismatch = rank_in_group >= arity - 1
        max_overlap = len(tokens) - (np.cumsum(implies_mismatch) - 1)

        parts = []
        for k in range(2, len(self.class_levels) + 2):
            last = first = np.flatnonzero(
                implies_mismatch & (max_overlap >= min_overlap) & (arity == k)
            )
            sums = tokens[last]
            for _ in range(k - 1):
                parent, offset = enumerate_elements(rank_in_group[first])
                last = last[parent]
                first = first[parent] - 1 - offset
                sums = sums[parent] + tokens[first]
            parts.append((sums, max_overlap[last]))
        return parts
