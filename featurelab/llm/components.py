"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest id.

    ``edges`` has two id columns. In each iteration, a node takes its smallest neighbour as its
    parent, that edge is shortcut to the grandparent, and the other edges move to the parents of
    their endpoints (Liu and Tarjan, 2019). The edge count never grows, and even a path graph
    converges in a logarithmic number of iterations. ``materialize`` writes a DataFrame to shared
    storage, which truncates the lineage and lets Spark split joins skewed by high-degree nodes.
    """
    high, low = F.col("high"), F.col("low")
    edges = _orient_edges(edges, *map(F.col, edges.columns), F.lit(True))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = edges.join(parents, "high").join(
            parents.toDF("low", "low_parent"), "low", "left"
        )
        is_parent_edge = low == F.col("parent")
        src = F.when(is_parent_edge, high).otherwise(F.col("parent"))
        has_moved = ~is_parent_edge | F.isnotnull("low_parent")
        edges = materialize(
            _orient_edges(joined, src, F.coalesce("low_parent", low), has_moved)
        )
        if edges.filter("has_moved").isEmpty():
            return edges.select(high.alias("node"), low.alias("root")).distinct()


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, has_moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.filter(src != dst).select(*endpoints, has_moved.alias("has_moved"))
