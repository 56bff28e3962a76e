"""Connected components of a graph with integer nodes, each labelled by its smallest node."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from tablesync.llm.steps import finish
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch


def compute_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a single task's edges to one per node: ``(nodes, smallest connected node)``."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return nodes, nodes[roots]


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Given ``node, other`` edges, return each non-root ``node`` with its component's ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until the graph is a
    star forest. The edge count never increases, even long chains converge in few iterations, and
    joins on high-degree nodes are salted. The result is stored in ``scratch``.
    """
    edges = edges.where("node != other").select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = finish(edges.distinct(), scratch)
    while not _is_star_forest(edges):
        edges = finish(_small_star(finish(_large_star(edges), scratch)), scratch)
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup(edges, _find_min_neighbours(edges), ["node"], "inner")
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees.where("points AND n > 1").count() == 0
