"""Flatten overlapping intervals into a timeline without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, zeroifnull

from tablesync.operators.ordered import in_order, total
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import materialize


def compute_coverage(intervals: DataFrame) -> DataFrame:
    """Compute how intervals ``id, low, high`` cover each segment between consecutive bounds.

    Returns one row per distinct ``bound`` with the number of ``intervals`` covering the segment
    that starts there, and their ``lowest_id``. A running sum could give the count but not the
    minimum, so segments are indexed and each interval is split into segment tree nodes of 1, 2,
    4, ... segments. On each level, an interval has at most two nodes and a segment belongs to one,
    so the cost is O(n log n) even if all intervals overlap.
    """
    spans = (
        intervals.where("low < high")
        .groupBy("low", "high")
        .agg(count("*").alias("intervals"), F.min("id").alias("lowest_id"))
    )
    segments = index_segments(intervals)
    tree_nodes = materialize(
        split_into_tree_nodes(spans, segments)
        .groupBy("level", "piece")
        .agg(
            F.sum("intervals").alias("intervals"), F.min("lowest_id").alias("lowest_id")
        )
    )
    return (
        lookup(
            add_enclosing_tree_nodes(segments, tree_nodes),
            tree_nodes,
            ["level", "piece"],
        )
        .groupBy("bound")
        .agg(
            zeroifnull(F.sum("intervals")).alias("intervals"),
            F.min("lowest_id").alias("lowest_id"),
        )
    )


def index_segments(intervals: DataFrame) -> DataFrame:
    """Index the segments starting at each ``bound`` of the non-empty intervals, as ``stretch``."""
    bounds = intervals.where("low < high").select(
        explode(array("low", "high")).alias("bound")
    )
    ordered_bounds = in_order(bounds.distinct(), [], ["bound"], like=bounds)
    return materialize(ordered_bounds.looking_back(stretch=total(lit(1))).rows)


def add_enclosing_tree_nodes(df: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Explode rows by each ``level`` in use, adding the node (``piece``) containing their segment."""
    levels = [level for (level,) in tree_nodes.select("level").distinct().collect()]
    exploded = df.withColumn("level", explode(lit(levels).cast("array<int>")))
    return exploded.withColumn("piece", expr("shiftright(stretch, level)"))


def split_into_tree_nodes(spans: DataFrame, segments: DataFrame) -> DataFrame:
    """Decompose each span from ``low`` to ``high`` into maximal segment tree nodes.

    Node ``p`` at level ``l`` covers 2^l segments starting at ``p * 2^l``. Of a level's nodes within
    a span, only the outermost two can lack the sibling needed to merge into a parent node.
    """
    indexed = spans.where("low < high")
    for bound_col, index_col in (("low", "first"), ("high", "stop")):
        indexed = lookup(
            indexed,
            segments.toDF(bound_col, index_col),
            [bound_col],
            "inner",
            like=spans,
        )
    boundary_nodes = (
        "array(if(begin % 2 = 1, begin, NULL), if(end % 2 = 1, end - 1, NULL))"
    )
    return (
        indexed.withColumn(
            "level", expr("explode(sequence(0, length(bin(stop - first)) - 1))")
        )
        .withColumn("begin", expr("shiftright(first - 1, level) + 1"))
        .withColumn("end", expr("shiftright(stop, level)"))
        .where("begin < end")
        .withColumn("piece", explode(expr(boundary_nodes)))
        .where("piece IS NOT NULL")
        .select(*spans.columns, "level", "piece")
    )
