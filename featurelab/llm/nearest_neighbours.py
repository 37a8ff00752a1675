"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

One extra coordinate maps all candidates onto the unit sphere, where the nearest point to a query is
the one with the highest inner product. Queries and candidates are grouped by their nearest pivot.
Per-group statistics bound the distance to any query's k-th neighbour, and a candidate is replicated
only to the query groups that those bounds cannot prune. Each group is then searched exactly, in
tiles of bounded size. How much is pruned depends on how clustered the vectors are.

Neighbouring groups that fit in one tile are co-partitioned under a ``team`` id and share one replica
of each candidate. The replica carries a bitmask of the groups that need it, which reduces shuffle
volume without adding any comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import enumerate_elements, lengths_to_offsets
from featurelab.llm.arrow_text import add_columns, iter_chunks
from featurelab.runtime.bounded import nested_literal, create_local_df
from featurelab.runtime.storage import materialize_as_parquet, working_tables

MIN_PIVOTS, MAX_PIVOTS = 8, 1024
_QUERIES_PER_PIVOT = 512
# Each group in a team takes one bit of a positive bigint mask.
_GROUPS_PER_TEAM = 63
_SCORES_AT_ONCE = 2**20
_COMPONENTS_AT_ONCE = 2**16
# Tolerance well above the rounding error of a distance on the unit sphere, so ties are never pruned.
_SLACK = 1e-6
_NO_SCORE = np.iinfo(np.int64).min
_RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or not finite."""

    def quantize_component(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int | None = None,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if fewer: ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A candidate
    with the query's own id is skipped, and ties go to the smaller id. Short vectors are zero-padded.
    A row is dropped if its id, vector or any component is null, or if its norm is 2**31 or more,
    which could overflow a score. Candidates are not deduplicated, and queries with the same id are
    ranked together. ``pivots`` and ``tile_rows`` affect only performance, never the result.
    """
    with working_tables(queries.sparkSession, "neighbour_search") as materialize:
        queries, candidates = materialize(_filter_valid_vectors(queries)), materialize(
            _filter_valid_vectors(candidates)
        )
        return materialize_as_parquet(
            _search_top_k(queries, candidates, k, pivots, tile_rows, materialize),
            "neighbours",
        )


def _search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int | None,
    tile_rows: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    agg_exprs = F.count("*"), F.max(F.size("vector")), F.max(_squared_norm())
    query_count, query_dim, max_query_sq_norm = queries.agg(*agg_exprs).first()
    candidate_count, candidate_dim, squared_radius = candidates.agg(*agg_exprs).first()
    if not query_count or not candidate_count:
        return create_local_df(queries.sparkSession, [], _RESULT)

    sphere = _SphericalTransform(
        max(query_dim, candidate_dim), max(squared_radius, 1) ** 0.5
    )
    pivots = min(
        pivots or max(query_count // _QUERIES_PER_PIVOT, MIN_PIVOTS), MAX_PIVOTS
    )
    sampled_vectors = (
        queries.orderBy(F.xxhash64("vec_id")).limit(pivots).toArrow()["vector"]
    )
    centres = np.unique(sphere.queries(sampled_vectors), axis=0)

    cell_stats, pivot_neighbours = _summarize_cells(candidates, sphere, centres, k)
    queries = materialize(
        _with_search_radius(queries, sphere, centres, pivot_neighbours, k)
    )
    groups = _aggregate_by_pivot(
        queries,
        len(centres),
        size=F.count("*"),
        bound=F.max("bound"),
        reach=F.max(F.col("distance") + F.col("bound")),
    )
    in_range = (
        _pairwise_distances(centres, centres) - cell_stats["radius"]
        <= groups["reach"][:, None] + _SLACK
    )
    teams = _QueryGroupAssignment.of(centres, groups["size"], tile_rows)
    num_row_blocks, num_col_blocks = (
        nested_literal((sizes // tile_rows + 1).astype(int).tolist(), "array<int>")[
            F.col("team")
        ]
        for sizes in (
            teams.members @ groups["size"],
            teams.members @ in_range @ cell_stats["size"],
        )
    )
    element_type = (
        "smallint" if max(max_query_sq_norm, squared_radius) < 2**30 else "int"
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        replica_col: str,
        num_replicas: Column,
    ):
        return df.select(
            "vec_id",
            F.col("vector").cast(f"array<{element_type}>"),
            "team",
            "groups",
            F.pmod(F.hash("vec_id"), num_blocks).alias(block_col),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
        ).groupBy("team", "row", "column")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile_queries, tile_candidates, sphere.width, k)

    replicas = _replicate(candidates, sphere, centres, groups, teams)
    partial_top_k = (
        group_by_tile(
            teams.assign(queries), "row", num_row_blocks, "column", num_col_blocks
        )
        .cogroup(
            group_by_tile(replicas, "column", num_col_blocks, "row", num_row_blocks)
        )
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return partial_top_k.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _SphericalTransform:
    """Maps vectors to points whose distances decrease as their inner products increase."""

    width: int
    radius: float

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = _vectors_to_matrix(vectors, self.width + 1).astype(np.float64)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        points = _vectors_to_matrix(vectors, self.width + 1) / self.radius
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points


@dataclass(frozen=True)
class _QueryGroupAssignment:
    """Maps each pivot's query group to a ``team`` id and a ``bit`` in that team's bitmask."""

    team: np.ndarray
    bit: np.ndarray

    @classmethod
    def of(
        cls, centres: np.ndarray, sizes: np.ndarray, tile_rows: int
    ) -> _QueryGroupAssignment:
        """Seed each team with the largest unassigned group, then add the nearest while they fit."""
        team = np.full(len(centres), -1)
        bit = np.zeros(len(centres), np.int64)
        pivot_distances = _pairwise_distances(centres, centres) - np.eye(len(centres))
        while len(unassigned := np.flatnonzero(team < 0)):
            nearest = unassigned[
                np.argsort(
                    pivot_distances[unassigned[sizes[unassigned].argmax()], unassigned],
                    kind="stable",
                )
            ]
            cutoff = np.searchsorted(np.cumsum(sizes[nearest]), tile_rows)
            selected = nearest[: np.clip(cutoff, 1, _GROUPS_PER_TEAM)]
            team[selected], bit[selected] = team.max() + 1, 1 << np.arange(
                len(selected)
            )
        return cls(team, bit)

    @property
    def members(self) -> np.ndarray:
        """Boolean membership matrix with one row per team and one column per group."""
        return np.arange(self.team.max() + 1)[:, None] == self.team

    def assign(self, queries: DataFrame) -> DataFrame:
        return queries.withColumns(
            {
                "team": nested_literal(self.team.tolist(), "array<int>")[
                    F.col("pivot")
                ],
                "groups": nested_literal(self.bit.tolist(), "array<bigint>")[
                    F.col("pivot")
                ],
            }
        )

    def masks(self, group_flags: np.ndarray) -> np.ndarray:
        """Pack one boolean column per group into one bitmask column per team."""
        return np.column_stack(
            [
                group_flags[:, is_member] @ self.bit[is_member]
                for is_member in self.members
            ]
        )


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.filter(F.col("vec_id").isNotNull() & (_squared_norm() < 2.0**62))


def _vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[enumerate_elements(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.sqrt(np.maximum(sq_norm_sums - 2 * left @ right.T, 0))


def _aggregate_by_pivot(
    df: DataFrame, pivots: int, **agg_exprs: Column
) -> dict[str, np.ndarray]:
    """Return each aggregate as an array indexed by pivot, with 0 for pivots that have no rows."""
    stats = df.groupBy("pivot").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    stats = stats.toArrow()
    return {
        name: np.bincount(stats["pivot"], stats[name], pivots) for name in agg_exprs
    }


def _summarize_cells(
    candidates: DataFrame, sphere: _SphericalTransform, centres: np.ndarray, k: int
) -> tuple[dict[str, np.ndarray], pa.Table]:
    """Return each Voronoi cell's size and radius, and the ``k + 1`` members nearest its pivot."""

    def find_nearest_pivot(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        distances = _pairwise_distances(sphere.candidates(vectors), centres)
        return distances.argmin(axis=1), distances.min(axis=1)

    added_schema = "pivot int, distance double"
    assigned_df = add_columns(
        candidates,
        F.col("vector"),
        find_nearest_pivot,
        added_schema,
        None,
        _COMPONENTS_AT_ONCE,
    )
    rank = F.row_number().over(
        Window.partitionBy("pivot").orderBy("distance", "vec_id")
    )
    pivot_neighbours = (
        assigned_df.withColumn("place", rank).filter(F.col("place") <= k + 1).toArrow()
    )
    return (
        _aggregate_by_pivot(
            assigned_df, len(centres), size=F.count("*"), radius=F.max("distance")
        ),
        pivot_neighbours,
    )


def _with_search_radius(
    queries: DataFrame,
    sphere: _SphericalTransform,
    centres: np.ndarray,
    pivot_neighbours: pa.Table,
    k: int,
) -> DataFrame:
    """Add each query's pivot, the distance to it, and a radius that contains ``k`` candidates."""
    ids = pivot_neighbours["vec_id"].to_numpy()
    points = sphere.candidates(pivot_neighbours["vector"])

    def compute_bounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _COMPONENTS_AT_ONCE):
            query_points = sphere.queries(chunk["vector"])
            pivot_distances = _pairwise_distances(query_points, centres)
            neighbour_distances = _pairwise_distances(query_points, points)
            neighbour_distances[chunk["vec_id"].to_numpy()[:, None] == ids] = np.inf
            neighbour_distances = np.pad(
                neighbour_distances, ((0, 0), (0, k)), constant_values=np.inf
            )
            new_columns = {
                "pivot": pivot_distances.argmin(axis=1).astype(np.int32),
                "distance": pivot_distances.min(axis=1),
                "bound": np.partition(neighbour_distances, k - 1)[:, k - 1],
            }
            yield pa.record_batch(
                {"vec_id": chunk["vec_id"], "vector": chunk["vector"], **new_columns}
            )

    schema = (
        "vec_id bigint, vector array<bigint>, pivot int, distance double, bound double"
    )
    return queries.mapInArrow(compute_bounds, schema)


def _replicate(
    candidates: DataFrame,
    sphere: _SphericalTransform,
    centres: np.ndarray,
    groups: dict[str, np.ndarray],
    teams: _QueryGroupAssignment,
) -> DataFrame:
    """Replicate each candidate to every ``team`` with ``groups`` whose top k may include it."""
    pivot_distances = _pairwise_distances(centres, centres)

    def route_candidates(vectors: pa.Array) -> list[pa.Array]:
        distances = _pairwise_distances(sphere.candidates(vectors), centres)
        in_range = distances <= groups["reach"] + _SLACK
        # Hyperplane pruning: a group lies beyond the bisector of its pivot and the candidate's.
        sq_distance_diff = np.square(distances) - np.square(
            distances.min(axis=1, keepdims=True)
        )
        plane_distances = (sq_distance_diff - _SLACK) / (
            2 * pivot_distances[distances.argmin(axis=1)] + _SLACK
        )
        is_needed = (
            (groups["size"] > 0)
            & in_range
            & (plane_distances <= groups["bound"] + _SLACK)
        )
        masks = teams.masks(is_needed)
        offsets = lengths_to_offsets(np.count_nonzero(masks, axis=1))
        nonzero_idx = np.nonzero(masks)
        columns = nonzero_idx[1].astype(np.int32), masks[nonzero_idx]
        return [pa.ListArray.from_arrays(offsets, values) for values in columns]

    added_schema = "team array<int>, groups array<bigint>"
    routed_df = add_columns(
        candidates,
        F.col("vector"),
        route_candidates,
        added_schema,
        None,
        _COMPONENTS_AT_ONCE,
    )
    return routed_df.select(
        "vec_id", "vector", F.inline(F.arrays_zip("team", "groups"))
    )


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, dim: int, k: int
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    left = _vectors_to_matrix(queries["vector"], dim)
    right = _vectors_to_matrix(candidates["vector"], dim)
    # float64 matmul is much faster, and is exact as long as every partial sum fits the mantissa.
    if (
        dim * int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0))
        < 2**53
    ):
        left = left.astype(np.float64)
        right = right.astype(np.float64)

    results = [np.empty((3, 0), np.int64)]
    query_bits = queries["groups"].to_numpy()
    masks = candidates["groups"].to_numpy()
    for bit in np.unique(query_bits):
        in_group = query_bits == bit
        is_needed = masks & bit != 0
        results.extend(
            _top_k_in_group(
                query_ids[in_group], left[in_group], ids[is_needed], right[is_needed], k
            )
        )
    columns = np.hstack(results)
    return pa.table(
        list(columns[:, columns[2] != _NO_SCORE]), ["query_id", "vec_id", "score"]
    )


def _top_k_in_group(
    query_ids: np.ndarray, left: np.ndarray, ids: np.ndarray, right: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield stacked query ids, candidate ids and scores. Sorted ``ids`` break ties by smaller id."""
    batch_size = _SCORES_AT_ONCE // max(len(ids), 1) + 1
    for start in range(0, len(left) if len(ids) else 0, batch_size):
        batch_query_ids = query_ids[start : start + batch_size]
        scores = (left[start : start + batch_size] @ right.T).astype(np.int64)
        scores[batch_query_ids[:, None] == ids] = _NO_SCORE
        for _ in range(min(k, len(ids))):
            best_idx = np.arange(len(batch_query_ids)), scores.argmax(axis=1)
            yield np.stack([batch_query_ids, ids[best_idx[1]], scores[best_idx]])
            scores[best_idx] = _NO_SCORE
