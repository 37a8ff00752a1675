"""Synthetic documents and pure-Python reference helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.runtime.bounded import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LANGUAGES = {
    "aa": "ka ki mo ta ra no su",
    "bb": "the ing er and st wh ou",
    "cc": "é eau ça ier où",
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = _LANGUAGES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "One  two\nthree",
    "Été ÉTÉ no break\x1cfile\x85next 😀 é \x00 中文",
    "12 34 ... !!!",
    "again " * 40,
    "x" * 30_000,
    generate_text(0, 60_000),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing columns with null."""
    return create_local_df(spark, rows, SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and temporary columns."""
    column_names = (
        "score lang_pred spans candidate block rank cell shard slot copies target source_key "
        "planned row digest size key count content ids n_tokens pivot Weight _0 a.b"
    )
    return df.withColumns({name: F.lit("mine") for name in column_names.split()})
