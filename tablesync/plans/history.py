"""Change feed analysis: row version history, timestamp reliability and replication lag."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import backlog, history, lag
from tablesync.plans.dataset import EXPORT_TIME, Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_CHANGES, SYNC_CONTROL


def row_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each run's versions and their validity periods."""
    dataset = Dataset(spark, data_dir)
    versions_df = history.build_version_history(dataset.read(RUN_LOG_CHANGES), RUN_LOG)
    return dataset.new_table("run_log_history").create(versions_df).read()


def change_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's column-level changes with the writer, old value and new value."""
    return history.change_field_audit(
        Dataset(spark, data_dir).read(RUN_LOG_CHANGES), RUN_LOG
    )


def stamp_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or non-advancing update timestamps and clock skew per writer."""
    return history.stamp_reliability(
        Dataset(spark, data_dir).read(RUN_LOG_CHANGES), RUN_LOG
    )


def row_sync_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each run to the sync whose watermark range covers its update timestamp."""
    dataset = Dataset(spark, data_dir)
    return lag.attribute_rows_to_syncs(
        dataset.read(RUN_LOG), dataset.read(SYNC_CONTROL), RUN_LOG
    )


def replication_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily replication lag, from commit to the end of the next successful sync."""
    dataset = Dataset(spark, data_dir)
    return lag.replication_lag_daily(
        dataset.read(RUN_LOG_CHANGES), dataset.read(SYNC_CONTROL), RUN_LOG
    )


def lookback_tradeoff(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (0, 1, 10, 60, 360, 1440, 10080),
) -> DataFrame:
    """Count late writes captured and rows reread per lookback window (up to a week by default)."""
    dataset = Dataset(spark, data_dir)
    feed_df, source_df, control_df = map(
        dataset.read, (RUN_LOG_CHANGES, RUN_LOG, SYNC_CONTROL)
    )
    return lag.lookback_tradeoff(feed_df, source_df, control_df, RUN_LOG, minutes)


def backlog_timeline(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    period: timedelta = timedelta(weeks=5),
) -> DataFrame:
    """Count writes newer than the watermark at each hour of the ``period`` ending at ``now``."""
    dataset = Dataset(spark, data_dir)
    feed_df = dataset.read(RUN_LOG_CHANGES)
    control_df = dataset.read(SYNC_CONTROL)
    return backlog.backlog_timeline(feed_df, control_df, RUN_LOG, now - period, now)
