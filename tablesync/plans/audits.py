"""Consistency checks on the sync audit trail."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import audits, recount
from tablesync.plans.dataset import EXPORT_TIME, Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_CHANGES, SYNC_CONTROL, SYNC_TASKS


def watermark_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and rewinds in the watermark ranges of each table's successful syncs."""
    return audits.watermark_chain_audit(Dataset(spark, data_dir).read(SYNC_CONTROL))


def control_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find control rows that are internally inconsistent."""
    return audits.control_row_audit(Dataset(spark, data_dir).read(SYNC_CONTROL))


def reconcile_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of each successful run log sync against the change feed."""
    dataset = Dataset(spark, data_dir)
    return recount.audit_sync_counts(
        dataset.read(SYNC_CONTROL), dataset.read(RUN_LOG_CHANGES), RUN_LOG
    )


def overlapping_syncs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syncs that started while another sync of the same table was running."""
    return audits.find_overlapping_syncs(Dataset(spark, data_dir).read(SYNC_CONTROL))


def failure_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive failed syncs into outages, with their first error and time to recovery."""
    return audits.failure_outages(Dataset(spark, data_dir).read(SYNC_CONTROL))


def schedule_gaps(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Find gaps between a task's runs that are much longer than its schedule interval."""
    dataset = Dataset(spark, data_dir)
    return audits.find_schedule_gaps(
        dataset.read(SYNC_CONTROL), dataset.read(SYNC_TASKS), now
    )


def stalled_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of at least five successful syncs that left a table's watermark unchanged."""
    return audits.stalled_watermarks(Dataset(spark, data_dir).read(SYNC_CONTROL))
