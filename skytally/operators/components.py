"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import lookup_join


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a bounded batch of edges to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), roots = endpoints.reshape(2, -1), np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("neighbour").alias("smallest"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).selectExpr(
        "node AS neighbour", "smallest", "0L AS followers"
    )
    incoming_edges = edges.selectExpr(
        "neighbour", "neighbour AS smallest", "1L AS followers"
    )
    targets = min_neighbours.unionByName(incoming_edges).groupBy("neighbour")
    targets = targets.agg(
        F.min("smallest").alias("smallest"), F.sum("followers").alias("followers")
    )
    return (
        lookup_join(edges, targets, ["neighbour"], "followers")
        .selectExpr("node", "smallest AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["node"], "degree")
    return joined.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    nodes = edges.selectExpr(
        "inline(array(struct(node, true AS larger), struct(neighbour AS node, false AS larger)))"
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(larger) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each node with its ``component``, identified by the smallest node it can reach.

    Edges must point from ``node`` to a smaller ``neighbour``. The smallest node of each component is omitted.
    Neighbours are aggregated rather than collected into lists, so there is no limit on node degree.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.withColumnRenamed("neighbour", "component")
