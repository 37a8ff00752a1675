"""An inverted index from trigrams to documents, with bitmaps as posting lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.expressions import unique_column_name
from featurelab.llm.trigram_query import MATCH_ALL, AllOf, Query, trigrams_in
from featurelab.operators.lookup import LookupTable


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings ``(trigram, block, members)`` for every byte trigram of the lowercased texts.

    Bit ``n`` of ``members`` represents document ``64 * block + n``. Materialize this table to search
    a corpus repeatedly. If it is not materialized, Spark pushes the trigram filter below the
    aggregation and builds only the postings that the search needs.
    """
    content = F.col("content")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        _block_id().alias("block"),
        _member_bit().alias("member"),
        F.lower("text").cast("binary").alias("content"),
    )
    starts = F.when(F.length(content) >= 3, F.sequence(F.lit(1), F.length(content) - 2))
    return (
        texts.withColumn("start", F.explode(starts))
        .groupBy(F.substring(content, F.col("start"), 3).alias("trigram"), "block")
        .agg(F.bit_or("member").alias("members"))
    )


def mark_candidates(
    docs: DataFrame, index: DataFrame, queries: Sequence[Query], output_col: str
) -> DataFrame:
    """Add ``output_col``, a boolean array indicating which queries the document satisfies.

    Rows with the same id share postings, and a row with a null id is a candidate for every query.
    """
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    if not trigrams:
        return docs.withColumn(output_col, F.array_repeat(F.lit(True), len(queries)))

    block_col = unique_column_name(docs, "block")
    trigram = F.col("trigram").cast("string")
    postings = F.map_from_entries(F.collect_list(F.struct(trigram, "members")))
    indexed_queries = {
        f"query_{n}": query for n, query in enumerate(queries) if query != MATCH_ALL
    }
    matching_blocks = (
        index.filter(trigram.isin(trigrams))
        .groupBy(F.col("block").alias(block_col))
        .agg(postings.alias("postings"))
        .select(
            block_col,
            *(
                _match_bitmap(query).alias(name)
                for name, query in indexed_queries.items()
            ),
        )
        .filter(
            reduce(lambda a, b: a | b, (F.col(name) != 0 for name in indexed_queries))
        )
        .select(block_col, F.struct(*indexed_queries).alias(output_col))
    )

    def is_candidate(query_index: int) -> Column:
        if f"query_{query_index}" not in indexed_queries:
            return F.lit(True)
        bitmap = F.zeroifnull(F.col(output_col)[f"query_{query_index}"])
        return F.col("doc_id").isNull() | (bitmap.bitwiseAND(_member_bit()) != 0)

    joined = LookupTable.compute(matching_blocks, [block_col]).attach(
        docs.withColumn(block_col, _block_id()), output_col
    )
    return joined.withColumn(
        output_col, F.array(*map(is_candidate, range(len(queries))))
    ).drop(block_col)


def _block_id() -> Column:
    return F.shiftright(F.col("doc_id").cast("bigint"), 6)


def _member_bit() -> Column:
    bit_position = F.pmod("doc_id", F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def _match_bitmap(query: Query) -> Column:
    """Return the bitmap of the documents in a block that satisfy the query."""
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("postings", F.lit(query)))
    bitmaps = map(_match_bitmap, query.parts)
    if isinstance(query, AllOf):
        return reduce(lambda a, b: a.bitwiseAND(b), bitmaps)
    return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)
