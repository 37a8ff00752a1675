"""Deterministic random values from a seed and row key, independent of partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int, salt: str, *keys: Column) -> Column:
    """Return a seeded 64-bit hash of the keys. Each ``salt`` gives a separate random stream."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def seeded_randint(bound: Column | int, seed: int, salt: str, *keys: Column) -> Column:
    """Return a uniform random integer in ``[0, bound)``."""
    return F.pmod(seeded_hash(seed, salt, *keys), F.lit(bound)).cast("int")


def random_label(key: Column, num_classes: int = 2, seed: int = DEFAULT_SEED) -> Column:
    """Return a random label independent of the row's features, as a chance-level baseline."""
    return seeded_randint(num_classes, seed, "label", key)
