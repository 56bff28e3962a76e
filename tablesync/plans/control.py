"""Control row lifecycle: opening, closing, journal replay, timeout and archival."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablesync.jobs import control as control_job
from tablesync.jobs import control_upkeep
from tablesync.jobs.sync import sync_once
from tablesync.plans.dataset import EXPORT_TIME, Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_LEGACY, SYNC_CONTROL, SYNC_JOURNAL


def init_control(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the control table after recreating it empty and running a full sync."""
    dataset = Dataset(spark, data_dir)
    control = control_job.init_control(
        dataset.writable(SYNC_CONTROL), replace=True, clock=lambda: now
    )
    sync_once(dataset.pair(), control)
    return control.read()


def open_run(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the control table as other readers see it while the next run log sync is running."""
    control = Dataset(spark, data_dir).control(lambda: now)
    control.open_run(RUN_LOG.name)
    return control.read()


def close_run_success(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the control table after the next run log sync completes."""
    dataset = Dataset(spark, data_dir)
    control = dataset.control(lambda: now)
    sync_once(dataset.pair(), control)
    return control.read()


def close_run_failure(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the control table after a sync from the legacy table, which has no key constraint.

    Any invalid key fails the sync.
    """
    dataset = Dataset(spark, data_dir)
    control = dataset.control(lambda: now)
    sync_once(dataset.pair(source=RUN_LOG_LEGACY), control)
    return control.read()


def apply_control_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control table after applying all open and close events from the journal."""
    dataset = Dataset(spark, data_dir)
    control = dataset.control()
    control_upkeep.apply_control_journal(control, dataset.read(SYNC_JOURNAL))
    return control.read()


def close_abandoned_runs(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    patience: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the control table after closing open runs that exceeded the ``patience`` timeout."""
    control = Dataset(spark, data_dir).control(lambda: now)
    control_upkeep.close_abandoned_runs(control, patience)
    return control.read()


def control_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = EXPORT_TIME,
    keep: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return the control table after archiving old rows, with ``keep`` as the retention period."""
    dataset = Dataset(spark, data_dir)
    control = dataset.control(lambda: now)
    control_upkeep.archive_old_runs(
        control, dataset.new_table("sync_control_archive"), keep
    )
    return control.read()
