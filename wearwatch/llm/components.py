"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.llm.hot_keys import HotKeys
from wearwatch.sources.storage import materialize


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a task-local union-find in place. ``roots`` maps each node to the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame, max_local_edges: int = 1 << 16) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, identified by one of its nodes.

    Each iteration rehashes the nodes and merges each one into the minimum-hash node among itself and its neighbours.
    This contracts the graph geometrically regardless of topology (Lacki, Mirrokni and Wlodarczyk, 2018). The minimum
    uses map-side partial aggregation and relabelling salts hot keys, so no task receives all edges of a high-degree
    node. Every iteration is materialized. Once at most ``max_local_edges`` edges remain (1 MiB by default), a single
    task computes the remaining components.
    """
    iterations = []
    edges = materialize(_canonicalize_edges(edges))
    while not iterations or edges.count() > max_local_edges:
        hot_keys = HotKeys.of(
            edges.selectExpr("explode(array(a, b)) AS node"), ["node"]
        )
        mapping = materialize(_find_min_neighbours(edges, len(iterations)))
        edges = materialize(
            _canonicalize_edges(_relabel_nodes(edges, ["a", "b"], mapping, hot_keys))
        )
        iterations.append((mapping, hot_keys))
    labels = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node bigint, component bigint"
    )
    for mapping, hot_keys in reversed(iterations):
        labels = _relabel_nodes(mapping, ["component"], labels, hot_keys)
    return labels


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack(batch.columns) for batch in batches]:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_edges(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch([nodes, nodes[roots]], names=["node", "component"])


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64("a", F.lit(seed))
    rank_b = F.xxhash64("b", F.lit(seed))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("first", "rank").alias("component"))


def _relabel_nodes(
    df: DataFrame, columns: list[str], mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace the node ids in ``columns`` according to ``mapping``, leaving unmapped ids unchanged.

    The original ids are kept until the last join, because rows that became identical would all get the same salt.
    """
    joined = df
    for column in columns:
        joined = hot_keys.join(
            joined, mapping.toDF(column, f"new_{column}"), [column], "left"
        )
    return joined.withColumns(
        {column: F.coalesce(f"new_{column}", column) for column in columns}
    ).select(df.columns)
