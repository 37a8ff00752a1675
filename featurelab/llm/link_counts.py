"""Count each document's links (matches) in the Jaccard join without materializing the pairs.

Each neighbourhood is hash-partitioned into parts of bounded size, and each pair of parts is compared
in one tile. A tile returns one partial count per document. Two documents may share several
neighbourhoods, so the pair is counted only in the one with the smallest hub.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import get_list_offsets
from featurelab.llm.packed_counts import unpack
from featurelab.llm.prefix_signatures import PrefixScheme
from featurelab.llm.shingle_sets import build_bit_matrix, tile_weight


def with_link_counts(
    distinct_docs: DataFrame,
    memberships: DataFrame,
    shingle_sets: DataFrame,
    scheme: PrefixScheme,
    shingles_per_tile: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``n_links`` to ``distinct_docs``, which has ``doc_id``, ``size`` and ``copies`` per text.

    ``memberships`` lists the neighbourhoods by ``hub``, and ``shingle_sets`` holds each text's
    ``tokens``. Exact duplicates of a text count as links, unless the text has no words.
    """
    doc_hubs = memberships.groupBy("doc_id").agg(F.collect_list("hub").alias("hubs"))
    docs = doc_hubs.join(shingle_sets.select("doc_id", "tokens"), "doc_id")
    docs = docs.join(distinct_docs.select("doc_id", "copies"), "doc_id")
    num_parts = F.least(
        F.ceil(2 * F.sum(tile_weight()) / shingles_per_tile), F.count("*")
    )
    tiles = (
        memberships.join(
            materialize(memberships.groupBy("hub").agg(num_parts.alias("parts"))), "hub"
        )
        .join(docs, "doc_id")
        .select(
            "hub",
            "doc_id",
            "size",
            "copies",
            "tokens",
            F.filter("hubs", lambda hub: hub < F.col("hub")).alias("smaller_hubs"),
            F.pmod(F.xxhash64("doc_id", "hub"), F.col("parts")).alias("part"),
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("meets"),
        )
        .withColumns(
            {"row": F.least("part", "meets"), "column": F.greatest("part", "meets")}
        )
        .groupBy("hub", "row", "column")
    )

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_links_in_tile(tile, scheme.percent)

    partial_counts = tiles.applyInArrow(count_links, "doc_id bigint, linked bigint")
    link_counts = partial_counts.groupBy("doc_id").agg(F.sum("linked").alias("linked"))
    total = F.when(
        F.col("size") > 0, F.col("copies") - 1 + F.zeroifnull("linked")
    ).otherwise(0)
    return (
        distinct_docs.join(link_counts, "doc_id", "left")
        .withColumn("n_links", total)
        .drop("linked")
    )


def _count_links_in_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    sizes, copies, part, paired_part = (
        tile[n].to_numpy() for n in ("size", "copies", "part", "meets")
    )
    smaller_hubs = tile["smaller_hubs"].combine_chunks()
    hub_bits = build_bit_matrix(
        smaller_hubs.flatten().to_numpy(), get_list_offsets(smaller_hubs)
    )
    token_bits = build_bit_matrix(*unpack(tile["tokens"], np.uint64))

    link_counts = np.zeros(len(tile), np.int64)
    for i in range(len(tile)):
        candidates = np.flatnonzero(part[:i] == paired_part[i])
        candidates = candidates[~(hub_bits[candidates] & hub_bits[i]).any(axis=1)]
        overlaps = np.bitwise_count(token_bits[candidates] & token_bits[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            100 * overlaps >= threshold_pct * (sizes[candidates] + sizes[i] - overlaps)
        ]
        link_counts[candidates] += copies[i]
        link_counts[i] += copies[candidates].sum()
    return pa.table({"doc_id": tile["doc_id"], "linked": link_counts}).filter(
        link_counts > 0
    )
