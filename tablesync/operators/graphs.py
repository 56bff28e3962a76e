"""Iterative graph traversal with no depth limit.

Each iteration at least doubles the path length, so a chain of a million edges takes at most twenty
iterations. Intermediate results are written to the shared checkpoint directory to truncate query
plans and tolerate executor loss, and are deleted once the final result is materialized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tablesync.operators.skew import fits_broadcast, join_many_to_many, lookup
from tablesync.sources.scratch import Scratch, materialize

# Broadcast joins avoid a shuffle and cost less than an extra iteration, so run several per iteration.
_BROADCAST_JOINS_PER_PASS = 7


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find each node's root by following its parent links.

    ``parent_links`` has one row per ``node``, with a null ``parent`` for roots. A root's ``label``
    propagates to its descendants. Returns ``node, root, depth, label, ring``. Nodes in or leading
    into a cycle have a null root, depth and label, with ``ring`` set to the cycle's minimum node.
    """
    with Scratch(parent_links.sparkSession) as scratch:
        return materialize(_traverse_to_roots(parent_links, scratch))


def _traverse_to_roots(parent_links: DataFrame, scratch: Scratch) -> DataFrame:
    paths = scratch.keep(
        parent_links.select(
            "node",
            coalesce("parent", "node").alias("target"),
            isnotnull("parent").cast("bigint").alias("depth"),
            isnull("parent").alias("arrived"),
            "label",
            col("node").alias("lowest"),
        )
    )
    columns = paths.columns
    resolved = []
    prev_target_count = None
    while True:
        known_paths = reduce(DataFrame.union, resolved, paths.select(*columns))
        resolved.append(paths.where("arrived").select(*columns))
        paths = scratch.keep(_extend_paths(paths.where("NOT arrived"), known_paths))
        unresolved = paths.where("NOT arrived")
        target_count, new_min_count = unresolved.agg(
            count_distinct("target"), count_if(col("lowest") < col("lowest_before"))
        ).first()
        # The distinct target count shrinks until all unresolved paths end in cycles, then stabilizes.
        if target_count == 0 or (
            target_count == prev_target_count and new_min_count == 0
        ):
            break
        prev_target_count = target_count

    rooted = reduce(DataFrame.union, resolved, paths.where("arrived").select(*columns))
    cyclic = unresolved.select("node", col("lowest_ahead").alias("ring"))
    return rooted.select(
        "node", col("target").alias("root"), "depth", "label"
    ).unionByName(cyclic, allowMissingColumns=True)


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its target (pointer jumping)."""
    next_paths = known_paths.select(
        col("node").alias("target"), struct(*known_paths.columns[1:]).alias("next")
    )
    paths = paths.withColumn("lowest_before", col("lowest"))
    for _ in range(_BROADCAST_JOINS_PER_PASS if fits_broadcast(next_paths) else 1):
        paths = lookup(paths, next_paths, ["target"]).selectExpr(
            "node",
            "next.target",
            "depth + next.depth AS depth",
            "next.arrived",
            "next.label",
            "least(lowest, next.lowest) AS lowest",
            "next.lowest AS lowest_ahead",
            "lowest_before",
        )
    return paths


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` between distinct nodes connected via ``origin, target`` edges.

    Once all paths of up to n hops are known, each new shortest path of up to 2n hops is an n-hop
    path followed by a known path. Only the n-hop frontier is extended, to avoid recomputing pairs.
    """
    direct_paths = edges.where("origin != target").distinct().withColumn("hops", lit(1))
    with Scratch(edges.sparkSession) as scratch:
        known_paths = frontier = scratch.keep(direct_paths)
        frontier_hops = 1
        while not frontier.isEmpty():
            next_paths = known_paths.selectExpr("origin AS via", "target", "hops")
            extended = (
                join_many_to_many(
                    frontier.selectExpr("origin", "target AS via"), next_paths, "via"
                )
                .where("origin != target")
                .groupBy("origin", "target")
                .agg((F.min("hops") + frontier_hops).alias("hops"))
            )
            new_paths = scratch.keep(
                extended.join(known_paths, ["origin", "target"], "left_anti")
            )
            frontier_hops *= 2
            known_paths, frontier = known_paths.union(new_paths), new_paths.where(
                col("hops") == frontier_hops
            )
        return materialize(known_paths)
