"""Cluster near duplicates with an exact Jaccard self-join on word shingles.

1. Identical texts are deduplicated, keeping the smallest id as the representative.
2. Each representative is indexed by its prefix signatures (``prefix_signatures``).
3. The most typical document for each signature becomes its hub. All documents under a hub's
   signatures form its neighbourhood, so every candidate pair shares a neighbourhood and pairs
   never need to be enumerated.
4. Neighbourhoods are verified in tiles of bounded size. Documents that are already connected are
   not compared, so a large cluster of near duplicates takes linear work.
5. The verified links are merged into connected components.

Aggregates are materialized before they are joined back, which lets Spark split skewed join keys.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.components import find_connected_components
from featurelab.llm.expressions import sanitized_text
from featurelab.llm.link_counts import with_link_counts
from featurelab.llm.packed_counts import choose_bucket_count, unpack
from featurelab.llm.prefix_signatures import PrefixScheme
from featurelab.llm.shingle_sets import build_bit_matrix, signed_sets, tile_weight
from featurelab.runtime.storage import materialize_as_parquet, working_tables

TILE_SHINGLES = 2**19
# Hub tiles replicate only the hub, so they can be much smaller.
_HUB_TILES_PER_TILE = 32
_MEMBER = ("hub", "tiles", "doc_id", "size", "reach")
_VERIFIED = (
    "hub bigint, tiles bigint, doc_id bigint, size bigint, reach bigint, "
    "with_hub boolean, root bigint, linked_id bigint, jaccard double"
)


@dataclass(frozen=True)
class NearDuplicates:
    """Result of near-duplicate detection.

    ``documents`` has ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``representative_id`` (the smallest id with identical text). ``links`` has
    verified pairs of representatives as ``doc_id``, ``linked_id`` and ``jaccard``: enough to
    connect every component, but not necessarily every similar pair.
    """

    documents: DataFrame
    links: DataFrame


def near_duplicates(
    docs: DataFrame,
    scheme: PrefixScheme = PrefixScheme(),
    width: int = 5,
    block_bytes: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> NearDuplicates:
    """Link documents whose ``width``-word shingle sets meet the scheme's similarity threshold.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit
    hash. A text with fewer than ``width`` words is treated as a single shingle. Null and blank
    texts have no shingles and are never linked. The threshold is inclusive. Rows with a null id
    are dropped, and rows that share an id are deduplicated, keeping the text with the smallest
    SHA-256. Other columns are ignored, and empty input produces empty results.

    ``count_links`` adds ``n_links``, the number of other documents each one is linked to. This
    compares all distinct texts in a cluster, whereas finding the cluster takes only linear work.
    ``block_bytes`` and ``tile_shingles`` limit per-task memory and do not affect the results.
    """
    spark = docs.sparkSession
    texts = (
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("bigint"), sanitized_text().alias("text"))
        .withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    )
    with working_tables(spark, "jaccard_join") as materialize:
        by_id = texts.groupBy("doc_id")
        digest = F.min("digest").alias("digest")
        size = F.max(F.octet_length("text")).alias("bytes")
        digests = materialize(
            by_id.agg(digest, size, (F.count("*") > 1).alias("is_repeated"))
        )
        representatives = materialize(
            digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        text_bytes, has_duplicate_ids = digests.agg(
            F.sum("bytes"), F.max("is_repeated")
        ).first()
        if has_duplicate_ids:
            # Blocks are partitioned by id, so deduplicate first to stop a hot id overfilling one.
            texts = by_id.agg(F.min_by("text", "digest").alias("text"), digest)
        n_blocks = choose_bucket_count(spark, text_bytes or 0, block_bytes)
        shingle_sets = materialize(
            signed_sets(texts, representatives, n_blocks, width, scheme)
        )

        members = materialize(_build_neighbourhoods(shingle_sets, materialize))
        links = _find_verified_links(
            members, shingle_sets, scheme.percent, tile_shingles, materialize
        )
        roots = find_connected_components(
            links.select("doc_id", "root"), materialize
        ).toDF("doc_id", "root")
        text_groups = representatives.join(
            shingle_sets.select("doc_id", "size"), "doc_id"
        ).join(roots, "doc_id", "left")
        if count_links:
            copy_counts = digests.groupBy("digest").agg(F.count("*").alias("copies"))
            text_groups = materialize(text_groups.join(copy_counts, "digest"))
            text_groups = with_link_counts(
                text_groups, members, shingle_sets, scheme, tile_shingles, materialize
            )
        text_groups = materialize(text_groups.withColumnRenamed("doc_id", "first_id"))

        representative_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(
            F.col("doc_id")
        )
        documents = digests.join(text_groups, "digest").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", representative_id).alias("component_id"),
            representative_id.alias("representative_id"),
            *(["n_links"] if count_links else []),
        )
        pairs = links.select(
            F.least("doc_id", "linked_id").alias("doc_id"),
            F.greatest("doc_id", "linked_id").alias("linked_id"),
            "jaccard",
        )
        return NearDuplicates(
            materialize_as_parquet(documents, "components"),
            materialize_as_parquet(pairs.distinct(), "links"),
        )


def _build_neighbourhoods(
    shingle_sets: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per hub and document whose ``size`` and ``reach`` allow a match in that hub."""
    # Among near duplicates, the one with the most common shingles is closest to the original.
    hub_score = F.shiftleft(F.floor(F.col("commonness") * 256), 48).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("doc_id"), 16)
    )
    postings = shingle_sets.select(
        "doc_id",
        "size",
        hub_score.alias("standing"),
        F.inline(F.arrays_zip("signatures", "reaches")).alias("signature", "reach"),
    )
    signature_stats = postings.groupBy("signature").agg(
        F.max("standing").alias("hub"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    signature_stats = materialize(
        signature_stats.filter(
            F.col("is_shared") & (F.col("min_size") <= F.col("max_reach"))
        )
    )
    is_hub = F.col("standing") == F.col("hub")
    return (
        postings.join(signature_stats, "signature")
        .filter(_is_within_reach() | is_hub)
        .groupBy("hub", "doc_id", "size", is_hub.alias("is_hub"))
        .agg(F.max("reach").alias("reach"))
    )


def _find_verified_links(
    members: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    tile_shingles: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return verified links that span the connected components of each neighbourhood.

    Each neighbourhood is first partitioned into small tiles, with the hub replicated to all of
    them. Members connected to the hub are transitively connected to each other. Only the unmatched
    members (those not connected to the hub) still need to be compared across tiles, and only with
    members that pass the size filter.
    """
    weight = tile_weight()
    is_unmatched = ~F.col("with_hub")

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", "hub"), F.col(count_col))

    def all_buckets(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def verify_tiles(tiled: DataFrame, *tile_cols: str) -> DataFrame:
        grouped = tiled.join(shingle_sets.select("doc_id", "tokens"), "doc_id").groupBy(
            "hub", *tile_cols
        )
        return materialize(
            grouped.applyInArrow(lambda tile: _verify_tile(tile, percent), _VERIFIED)
        )

    hub_tile_size = tile_shingles / _HUB_TILES_PER_TILE
    n_hub_tiles = F.ceil(F.sum(weight) / hub_tile_size)
    tile_counts = members.groupBy("hub").agg(
        F.least(n_hub_tiles, F.count("*") - 1).alias("tiles")
    )
    tile_ids = F.when(F.col("is_hub"), all_buckets("tiles")).otherwise(
        F.array(hash_bucket("tiles"))
    )
    root = F.when(F.col("is_hub"), F.col("doc_id")).alias("root")
    joined = members.join(materialize(tile_counts.filter(F.col("tiles") > 0)), "hub")
    verified = verify_tiles(
        joined.select(*_MEMBER, root, F.explode(tile_ids).alias("tile")), "tile"
    )

    multi_tile_members = verified.filter(F.col("tiles") > 1).drop("tiles")
    if not multi_tile_members.filter(is_unmatched).isEmpty():
        unmatched_weight = F.sum(F.when(is_unmatched, weight))
        # Unmatched members are replicated to every tile, so having fewer allows smaller tiles.
        target_weight = F.least(
            F.greatest(unmatched_weight, F.lit(hub_tile_size)), F.lit(tile_shingles)
        )
        unmatched_stats = multi_tile_members.groupBy("hub").agg(
            F.ceil(F.sum(weight) / target_weight).alias("tiles"),
            F.ceil(unmatched_weight / tile_shingles).alias("parts"),
            F.min(F.when(is_unmatched, F.col("size"))).alias("min_size"),
            F.max(F.when(is_unmatched, F.col("reach"))).alias("max_reach"),
        )
        joined = multi_tile_members.join(
            materialize(unmatched_stats.filter(F.col("parts") > 0)), "hub"
        )
        root = F.when(~is_unmatched, F.col("root")).alias("root")
        unmatched = joined.filter(is_unmatched).select(
            *_MEMBER,
            root,
            F.explode(all_buckets("tiles")).alias("tile"),
            hash_bucket("parts").alias("part"),
        )
        candidates = joined.filter(_is_within_reach()).select(
            *_MEMBER,
            root,
            hash_bucket("tiles").alias("tile"),
            F.explode(all_buckets("parts")).alias("part"),
        )
        verified = verified.union(
            verify_tiles(unmatched.union(candidates).distinct(), "tile", "part")
        )
    return verified.filter(F.col("linked_id").isNotNull())


def _is_within_reach() -> Column:
    """Check whether a document passes the size filter set by ``min_size`` and ``max_reach``."""
    return (F.col("reach") >= F.col("min_size")) & (F.col("size") <= F.col("max_reach"))


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Run a breadth-first search over the exact similarity graph of a tile's documents.

    The search starts from the documents already connected to the hub, which share the smallest
    ``root``. Each document is compared only with unvisited candidates.
    """
    tile = tile.sort_by("doc_id")
    ids, sizes, reaches = (
        tile[name].to_numpy() for name in ("doc_id", "size", "reach")
    )
    bits = build_bit_matrix(*unpack(tile["tokens"], np.uint64))
    known_roots = tile["root"].to_pylist()
    hub = min((root for root in known_roots if root is not None), default=None)
    with_hub = np.array([hub is not None and root == hub for root in known_roots])
    roots = np.where(with_hub, hub or 0, ids)
    linked_ids = ids.copy()
    similarities = np.zeros(len(ids))

    queue = deque(np.flatnonzero(with_hub))
    unvisited = ~with_hub
    while unvisited.any():
        current = queue.popleft() if queue else unvisited.argmax()
        unvisited[current] = False
        candidates = np.flatnonzero(
            unvisited & (sizes <= reaches[current]) & (reaches >= sizes[current])
        )
        overlaps = np.bitwise_count(bits[candidates] & bits[current]).sum(
            axis=1, dtype=np.int64
        )
        unions = sizes[candidates] + sizes[current] - overlaps
        is_similar = 100 * overlaps >= percent * unions
        candidates = candidates[is_similar]
        roots[candidates], with_hub[candidates] = roots[current], with_hub[current]
        linked_ids[candidates], similarities[candidates] = (
            ids[current],
            (overlaps / unions)[is_similar],
        )
        unvisited[candidates] = False
        queue.extend(candidates)

    results = {
        "with_hub": with_hub,
        "root": roots,
        "linked_id": pa.array(linked_ids, mask=linked_ids == ids),
        "jaccard": similarities,
    }
    return pa.table({name: tile[name] for name in _MEMBER} | results)
