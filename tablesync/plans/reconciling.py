"""Reconcile the run log with its replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tablesync.functions.wallclock import ntz_literal
from tablesync.operators import reconcile
from tablesync.plans.dataset import Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_REPLICA, RUN_STEPS_REPLICA
from tablesync.spec import TableSpec


def _read_source_and_replica(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, TableSpec]:
    dataset = Dataset(spark, data_dir)
    return dataset.read(RUN_LOG), dataset.read(RUN_LOG_REPLICA), RUN_LOG


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key where the source and replica differ, with the mismatched columns."""
    return reconcile.reconcile_rows(*_read_source_and_replica(spark, data_dir))


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and value mismatches between the source and replica per column."""
    return reconcile.reconcile_columns(*_read_source_and_replica(spark, data_dir))


def reconcile_daily_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica row counts and content digests per job and start date."""
    start_date = col("pipeline_start_dt").cast("date").alias("start_date")
    return reconcile.reconcile_digests(
        *_read_source_and_replica(spark, data_dir), by=["pipeline_id", start_date]
    )


def reconcile_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of run ID ranges to resync without including any in-sync rows."""
    ranges_df = reconcile.find_unhealthy_key_ranges(
        *_read_source_and_replica(spark, data_dir)
    )
    return ranges_df.withColumnsRenamed(
        {"first_key": "first_run_id", "last_key": "last_run_id"}
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs missing or stale in the replica that no later sync will pick up, with the cause."""
    watermark = ntz_literal(Dataset(spark, data_dir).watermark())
    missed_df = reconcile.missed_changes(
        *_read_source_and_replica(spark, data_dir), watermark
    )
    return missed_df.select(
        RUN_LOG.key,
        RUN_LOG.stamp,
        RUN_LOG.writer,
        "in_replica",
        "replica_stamp",
        "cause",
    )


def failover_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data loss that an immediate failover would cause per domain and provider."""
    group_cols = ["domain_id", "provider_source_id"]
    return reconcile.compute_failover_loss(
        *_read_source_and_replica(spark, data_dir), by=group_cols, job="pipeline_id"
    )


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each domain's share of runs with no matching replica row from a 10% key sample."""
    return reconcile.sampled_reconciliation(
        *_read_source_and_replica(spark, data_dir), by=["domain_id"]
    )


def replica_orphan_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that have replicated steps but are missing from the replica, with the cause."""
    dataset = Dataset(spark, data_dir)
    step_stats_df = (
        dataset.read(RUN_STEPS_REPLICA)
        .groupBy(RUN_LOG.key)
        .agg(
            count("*").alias("n_steps"),
            F.max(RUN_STEPS_REPLICA.stamp).alias("latest_step"),
        )
    )
    replica_df = dataset.read(RUN_LOG_REPLICA)
    source_df = dataset.read(RUN_LOG)
    return reconcile.find_orphans(
        step_stats_df, replica_df, source_df, RUN_LOG, ntz_literal(dataset.watermark())
    )
