"""Count tokens and build a vocabulary of the most frequent ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.text import (
    SEQUENCE_LENGTH,
    SPECIAL_TOKENS,
    decode_ids,
    encode_tokens,
)
from featurelab.runtime.bounded import collect_bounded, create_local_df
from featurelab.runtime.storage import checkpoint

DEFAULT_VOCABULARY_SIZE = 10_000

# Cap the vocabulary size because it is sent to every task.
MAX_VOCABULARY_SIZE = 1_000_000

_POSITIONS_PER_TEXT = 10**10


def count_tokens(df: DataFrame, key: str, tokens: Column) -> DataFrame:
    """Return each token's ``freq`` and the integer key and position of its first occurrence."""
    return merge_token_counts(token_occurrences(df, key, tokens))


def count_tokens_and_lengths(
    df: DataFrame, key: str, tokens: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute ``count_tokens`` and the number of ``texts`` of each ``length`` in a single pass.

    Each text's length is appended as a sentinel token prefixed with a space, so real tokens must
    not contain spaces.
    """
    with_length = F.array_append(
        "tokens", F.concat(F.lit(" "), F.size("tokens").cast("string"))
    )
    counts = checkpoint(
        count_tokens(df.select(key, tokens.alias("tokens")), key, with_length)
    )
    is_length = F.col("token").startswith(" ")
    length_counts = counts.filter(is_length).select(
        F.col("token").try_cast("int").alias("length"), F.col("freq").alias("texts")
    )
    return counts.filter(~is_length), length_counts


def token_occurrences(df: DataFrame, key: str, tokens: Column) -> DataFrame:
    """Explode tokens into one row per occurrence, with ``freq`` 1, for ``merge_token_counts``."""
    return df.select(
        F.col(key).cast("bigint").alias("first_key"),
        F.posexplode(tokens).alias("first_position", "token"),
        F.lit(1).cast("bigint").alias("freq"),
    )


def merge_token_counts(counts: DataFrame) -> DataFrame:
    """Merge partial token counts, summing frequencies and keeping the earliest occurrence."""
    # Pack key and position into one decimal to allow a hash aggregate; min(struct) needs a sort.
    radix = F.lit(_POSITIONS_PER_TEXT)
    occurrence = F.col("first_key").cast("decimal(19,0)") * radix + F.col(
        "first_position"
    )
    position = F.pmod("first", radix)
    return (
        counts.groupBy("token")
        .agg(F.sum("freq").alias("freq"), F.min(occurrence).alias("first"))
        .select(
            "token",
            "freq",
            F.call_function("div", F.col("first") - position, radix).alias("first_key"),
            position.cast("int").alias("first_position"),
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and their frequencies in ID order, with special tokens first."""

    entries: tuple[str, ...]
    freqs: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        tokens: Column,
        size: int = DEFAULT_VOCABULARY_SIZE,
    ) -> Vocabulary:
        return cls.from_counts(count_tokens(df, key, tokens), size)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, size: int = DEFAULT_VOCABULARY_SIZE
    ) -> Vocabulary:
        """Select up to ``size`` entries by frequency, breaking ties by first occurrence."""
        max_words = max_vocabulary_words(size)
        top_tokens = counts.orderBy(
            F.desc("freq"), "first_key", "first_position"
        ).limit(max_words)
        rows = collect_bounded(top_tokens, max_words, "words")
        return cls(
            entries=(*SPECIAL_TOKENS, *(row["token"] for row in rows)),
            freqs=(*[0] * len(SPECIAL_TOKENS), *(row["freq"] for row in rows)),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Load a vocabulary from a table produced by ``to_table``."""
        rows = sorted(
            collect_bounded(table, MAX_VOCABULARY_SIZE, "entries"),
            key=lambda row: row["token_id"],
        )
        entries = tuple(row["token"] for row in rows)
        ids = [row["token_id"] for row in rows]
        if (
            ids != list(range(len(rows)))
            or entries[: len(SPECIAL_TOKENS)] != SPECIAL_TOKENS
        ):
            raise ValueError(
                "a vocabulary must start with the special tokens and have no id gaps"
            )
        return cls(entries, tuple(row["freq"] for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(self)), self.entries, self.freqs)
        return create_local_df(
            spark, rows, "token_id int, token string, freq bigint"
        ).coalesce(1)

    def to_maps(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the ID-to-token and token-to-ID tables, each sorted by its lookup key."""
        by_id = self.to_table(spark)
        by_token = by_id.select("token", "token_id").sortWithinPartitions("token")
        return {"id_to_token": by_id, "token_to_id": by_token}

    def __len__(self) -> int:
        return len(self.entries)

    @property
    def words(self) -> tuple[str, ...]:
        """The vocabulary entries, excluding special tokens."""
        return self.entries[len(SPECIAL_TOKENS) :]

    def encode(self, tokens: Column, length: int = SEQUENCE_LENGTH) -> Column:
        return encode_tokens(tokens, self.entries, length)

    def decode(self, ids: Column) -> Column:
        return decode_ids(ids, self.entries)


def max_vocabulary_words(size: int) -> int:
    """Return how many words fit in a vocabulary of ``size`` entries, excluding special tokens."""
    if not len(SPECIAL_TOKENS) <= size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"a vocabulary holds from {len(SPECIAL_TOKENS)} to {MAX_VOCABULARY_SIZE:,} entries"
        )
    return size - len(SPECIAL_TOKENS)
