"""Trace run and job lineage in the run log and assess how a restore would affect it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tablesync.functions.rows import first_matching_label
from tablesync.operators.graphs import find_roots, find_shortest_paths
from tablesync.operators.reconcile import with_is_replicated
from tablesync.operators.skew import lookup
from tablesync.schemas import RUN_LOG

_CODE = "orchestration_pipeline_run_cd"
_PARENT_CODE = "parent_orchestration_pipeline_run_cd"


def _build_parent_links(runs: DataFrame) -> DataFrame:
    """Link each run to its parent. Retries reuse a run code, which resolves to the earliest run."""
    first_run_per_code = (
        runs.where(isnotnull(_CODE))
        .groupBy(col(_CODE).alias("code"))
        .agg(F.min(RUN_LOG.key).alias("parent"))
    )
    nodes = runs.select(col(RUN_LOG.key).alias("node"), col(_PARENT_CODE).alias("code"))
    linked = lookup(nodes.where("code IS NOT NULL"), first_run_per_code, ["code"])
    return linked.unionByName(
        nodes.where("code IS NULL"), allowMissingColumns=True
    ).select(
        "node",
        "parent",
        when(isnull("code"), "root").otherwise("dangling").alias("label"),
    )


def find_lineage_roots(runs: DataFrame) -> DataFrame:
    """Return each run's root run and its depth in the lineage tree.

    ``ending`` is ``root``, ``dangling`` if the root references an unknown parent, or ``cycle``.
    """
    return find_roots(_build_parent_links(runs)).select(
        col("node").alias(RUN_LOG.key),
        col("root").alias("root_run_id"),
        col("depth").cast("int"),
        coalesce("label", lit("cycle")).alias("ending"),
    )


def run_tree_sync_status(runs: DataFrame, replica: DataFrame) -> DataFrame:
    """Report whether each run tree is fully replicated, partially replicated or absent."""
    run_trees = find_roots(_build_parent_links(runs)).select(
        col("node").alias(RUN_LOG.key), coalesce("root", "ring").alias("family")
    )
    replicated_count = col("replicated_runs")
    states = {
        "complete": replicated_count == col("n_runs"),
        "absent": replicated_count == 0,
    }
    return (
        with_is_replicated(runs, replica, RUN_LOG)
        .join(run_trees, RUN_LOG.key)
        .groupBy("family")
        .agg(
            F.min(RUN_LOG.key).alias("family_id"),
            count("*").alias("n_runs"),
            count_if("is_replicated").alias("replicated_runs"),
        )
        .drop("family")
        .withColumn("state", first_matching_label(states, otherwise="torn"))
    )


def compute_job_dependency_closure(runs: DataFrame) -> DataFrame:
    """Compute the transitive closure of job dependencies, with the minimum ``hops`` per pair."""
    edges = runs.selectExpr(
        "parent_orchestration_pipeline_nm AS origin",
        "orchestration_pipeline_nm AS target",
    )
    return find_shortest_paths(edges).toDF("upstream_job", "downstream_job", "hops")
