"""Inject semantic and syntactic noise into texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, seeded_hash
from featurelab.functions.noise import (
    MIN_TOKENS_TO_EDIT,
    MIN_TOKENS_TO_SWAP,
    edited_versions,
    planned_edits,
    swapped_versions,
)

CLEAN = "clean"
SEMANTIC = "semantic"
SYNTACTIC = "syntactic"
NOISE_TYPES = (SEMANTIC, SYNTACTIC)
CONDITION_COLUMNS = ("noise_type", "noise_level")

# The level used to compare the two noise types, and the levels used in a sweep.
COMPARISON_LEVEL = 0.2
SWEEP_LEVELS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5)


class NoiseCondition(NamedTuple):
    noise_type: str
    noise_level: float = 0.0


def build_noise_conditions(*levels: float) -> list[NoiseCondition]:
    """Return a condition for each combination of noise type and level."""
    return [
        NoiseCondition(noise_type, level)
        for noise_type in NOISE_TYPES
        for level in levels
    ]


@dataclass(frozen=True)
class TextNoise:
    """Adds noise to the ``tokens`` column, seeded per row by the unique ``key`` column.

    Semantic noise deletes tokens, duplicates them or replaces them with ``words``; syntactic noise
    only swaps them. The level is the number of edits per token, with a minimum of ``min_edits``
    per text even at level 0. Higher levels extend the edit sequence of lower ones, which keeps
    sweeps smooth.
    """

    key: str
    words: Sequence[str] = ()
    seed: int = DEFAULT_SEED
    min_edits: int = 1

    def planned_edits(self, level: Column | float) -> Column:
        return planned_edits(F.size("tokens"), level, self.min_edits)

    def effective_edits(self, noise_type: Column, level: Column | float) -> Column:
        """Return ``planned_edits``, or 0 if the text is too short for the noise type."""
        min_tokens = F.when(noise_type == SEMANTIC, MIN_TOKENS_TO_EDIT).when(
            noise_type == SYNTACTIC, MIN_TOKENS_TO_SWAP
        )
        return F.when(
            F.size("tokens") >= min_tokens, self.planned_edits(level)
        ).otherwise(0)

    def semantic(self, level: float) -> Column:
        """Return a struct of the edited ``tokens`` and the count of each edit type."""
        return self._edited([level])[0]

    def syntactic(self, level: float) -> Column:
        """Return the tokens after random swaps."""
        return self._versions(SYNTACTIC, [level])[0]

    def tokens_under(self, condition: NoiseCondition) -> Column:
        return self._versions(condition.noise_type, [condition.noise_level])[0]

    def expand(self, df: DataFrame, conditions: Sequence[NoiseCondition]) -> DataFrame:
        """Explode each row by condition, adding ``CONDITION_COLUMNS`` and ``noisy_tokens``.

        Each text is tokenized once, and all levels of a noise type share one edit sequence.
        """
        versions = []
        for noise_type in dict.fromkeys(
            condition.noise_type for condition in conditions
        ):
            levels = sorted(level for kind, level in conditions if kind == noise_type)
            tokens_by_level = self._versions(noise_type, levels)
            versions += (
                F.struct(
                    F.lit(noise_type).alias("noise_type"),
                    F.lit(float(level)).alias("noise_level"),
                    tokens_by_level[i].alias("noisy_tokens"),
                )
                for i, level in enumerate(levels)
            )
        with_versions = df.withColumn("_versions", F.array(*versions))
        return with_versions.select(*df.columns, F.inline_outer("_versions"))

    def _versions(self, noise_type: str, levels: Sequence[float]) -> Column:
        """Return an array of token arrays, one per level. ``levels`` must be ascending."""
        if noise_type == SEMANTIC:
            return self._edited(levels)["tokens"]
        if noise_type == SYNTACTIC:
            row_seed = seeded_hash(self.seed, SYNTACTIC, F.col(self.key))
            return swapped_versions(
                F.col("tokens"), list(map(self.planned_edits, levels)), row_seed
            )
        if noise_type == CLEAN:
            return F.array(*["tokens"] * len(levels))
        raise ValueError(f"unknown noise type {noise_type!r}")

    def _edited(self, levels: Sequence[float]) -> Column:
        row_seed = seeded_hash(self.seed, SEMANTIC, F.col(self.key))
        edit_counts = list(map(self.planned_edits, levels))
        return edited_versions(F.col("tokens"), edit_counts, row_seed, self.words)


def noisy_text(text: Column, noisy_tokens: Column, noise_type: Column) -> Column:
    """Join the tokens with spaces, or return ``text`` if it is clean or too short to reorder."""
    too_short = (noise_type == SYNTACTIC) & (F.size(noisy_tokens) < MIN_TOKENS_TO_SWAP)
    joined = F.array_join(noisy_tokens, " ")
    return F.when((noise_type == CLEAN) | too_short, text).otherwise(joined)
