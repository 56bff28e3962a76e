"""Audit the row counts of past syncs against source history reconstructed from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_add, when, zeroifnull

from tablesync.functions.rows import first_matching_label
from tablesync.operators.as_of import AsOfJoin
from tablesync.operators.capture import get_successful_runs
from tablesync.operators.intervals import (
    split_into_tree_nodes,
    add_enclosing_tree_nodes,
    index_segments,
)
from tablesync.operators.ordered import in_order, running_min, total
from tablesync.operators.skew import lookup, deduplicate_hot_keys
from tablesync.sources.scratch import Scratch, materialize
from tablesync.spec import TableSpec

_TREE_NODE_KEYS = ["level", "piece"]


def audit_sync_counts(
    control_df: DataFrame, change_feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count the source rows in each successful sync's watermark range as of its start time.

    Returns ``expected_rows`` and ``logged_rows``, with a ``finding``: match, short, excess, or
    unknown if a count is missing. Ranges may overlap arbitrarily, but writes are never joined to
    individual syncs: each range is split into a few segment tree nodes, and each node keeps a
    running count over time.
    """
    syncs_df = get_successful_runs(control_df, spec.name).select(
        "sync_run_id",
        col("sync_start_timestamp").alias("time"),
        col("watermark_from").alias("low"),
        col("watermark_to").alias("high"),
        try_add("rows_inserted", "rows_updated").alias("logged_rows"),
    )
    is_auditable = isnotnull("time") & isnotnull("low") & isnotnull("high")
    expected_counts_df = _count_expected_rows(
        syncs_df.where(is_auditable).drop("logged_rows"), change_feed, spec
    )
    expected = col("expected_rows")
    logged = col("logged_rows")
    finding_conditions = {
        "match": logged == expected,
        "short": logged < expected,
        "excess": logged > expected,
    }
    return (
        syncs_df.join(expected_counts_df, "sync_run_id", "left")
        .withColumn("expected_rows", when(is_auditable, zeroifnull("held")))
        .select(
            "sync_run_id",
            expected,
            logged,
            first_matching_label(finding_conditions, "unknown").alias("finding"),
        )
    )


def _count_expected_rows(
    syncs_df: DataFrame, change_feed: DataFrame, spec: TableSpec
) -> DataFrame:
    with Scratch(change_feed.sparkSession) as scratch:
        segments_df = index_segments(syncs_df)
        sync_nodes_df = scratch.keep(
            split_into_tree_nodes(syncs_df, segments_df).drop("low", "high")
        )
        versions_df = scratch.keep(_get_validity_intervals(change_feed, spec))
        version_segments_df = AsOfJoin(
            versions_df, segments_df, "bound", ["change_id"]
        ).last_strictly_before()
        distinct_nodes_df = sync_nodes_df.select(*_TREE_NODE_KEYS).distinct()
        count_deltas_df = scratch.keep(
            lookup(
                add_enclosing_tree_nodes(version_segments_df, sync_nodes_df),
                distinct_nodes_df,
                _TREE_NODE_KEYS,
                "inner",
            )
            .selectExpr(
                *_TREE_NODE_KEYS,
                "stack(2, committed_at, 1, superseded_at, -1) AS (time, step)"
            )
            .where("time IS NOT NULL")
            .groupBy(*_TREE_NODE_KEYS, "time")
            .agg(F.sum("step").alias("step"))
        )
        # Count deltas have a null run id, so they sort before syncs that start at the same time.
        timeline_df = count_deltas_df.unionByName(
            sync_nodes_df, allowMissingColumns=True
        )
        return materialize(
            in_order(timeline_df, _TREE_NODE_KEYS, ["time", "sync_run_id"])
            .looking_back(held=total(col("step")))
            .rows.where("sync_run_id IS NOT NULL")
            .groupBy("sync_run_id")
            .agg(F.sum("held").alias("held"))
        )


def _get_validity_intervals(change_feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the update timestamp (``bound``) and validity interval of each source row version.

    A write is superseded once any later write to its key is committed, and a redelivered write by
    its duplicate. Versions that were never current are dropped.
    """
    writes_df = change_feed.select(
        *spec.keys, "change_id", "committed_at", col(spec.stamp).alias("bound")
    )
    return (
        in_order(deduplicate_hot_keys(writes_df, "change_id"), spec.keys, ["change_id"])
        .looking_ahead(superseded_at=running_min(col("committed_at")))
        .rows.where(
            "bound IS NOT NULL AND (superseded_at IS NULL OR superseded_at > committed_at)"
        )
        .drop(*spec.keys)
    )
