"""Operational reports for monitoring syncs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import monitoring
from tablesync.plans.dataset import EXPORT_TIME, Dataset
from tablesync.schemas import INITIAL_WATERMARK, RUN_LOG, SYNC_CONTROL, SYNC_TASKS
from tablesync.sources.time_window import TimeWindow


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent sync runs."""
    return monitoring.get_recent_runs(Dataset(spark, data_dir).read(SYNC_CONTROL))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sync run history, newest first."""
    return monitoring.get_run_history(Dataset(spark, data_dir).read(SYNC_CONTROL))


def runs_since(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the sync runs started in the last 24 hours, newest first."""
    period = timedelta(hours=24)
    time_window = TimeWindow("sync_start_timestamp", first=now - period)
    return monitoring.runs_since(
        Dataset(spark, data_dir).read(SYNC_CONTROL, time_window), now, period
    )


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed sync runs, newest first."""
    return monitoring.get_failed_runs(Dataset(spark, data_dir).read(SYNC_CONTROL))


def failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full error message of each failed sync run."""
    return monitoring.get_failure_messages(Dataset(spark, data_dir).read(SYNC_CONTROL))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary message for each finished sync run."""
    return monitoring.run_summary(Dataset(spark, data_dir).read(SYNC_CONTROL))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run counts, outcomes, rows synced and average duration, newest first."""
    return monitoring.daily_stats(Dataset(spark, data_dir).read(SYNC_CONTROL))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update timestamp in the run log."""
    return monitoring.get_source_freshness(
        Dataset(spark, data_dir).read(RUN_LOG), RUN_LOG
    )


def current_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum watermark across all tables."""
    return monitoring.current_watermark(Dataset(spark, data_dir).read(SYNC_CONTROL))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the run log rows newer than the maximum watermark across all tables."""
    dataset = Dataset(spark, data_dir)
    control_df = dataset.read(SYNC_CONTROL)
    watermark = monitoring.current_watermark(control_df).first()[0] or INITIAL_WATERMARK
    unsynced_df = dataset.read(RUN_LOG, TimeWindow(RUN_LOG.stamp, first=watermark))
    return monitoring.count_pending_rows(unsynced_df, control_df, RUN_LOG)


def sync_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log's freshness, watermark and backlog in one row to diagnose missing data."""
    dataset = Dataset(spark, data_dir)
    return monitoring.sync_diagnosis(
        dataset.read(RUN_LOG), dataset.read(SYNC_CONTROL), RUN_LOG
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed sync runs by normalized error message."""
    return monitoring.group_by_error_signature(
        Dataset(spark, data_dir).read(SYNC_CONTROL)
    )


def sync_health(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return one health status row per synced table."""
    dataset = Dataset(spark, data_dir)
    return monitoring.sync_health(
        dataset.read(SYNC_CONTROL), dataset.read(SYNC_TASKS), now
    )
