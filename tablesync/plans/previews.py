"""Dry-run previews of the next run log sync. No tables are modified."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.functions.wallclock import ntz_literal
from tablesync.operators import capture, merge
from tablesync.plans.dataset import Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_REPLICA, SYNC_CONTROL
from tablesync.sources.scratch import materialize
from tablesync.sources.time_window import TimeWindow


class _NextSyncInputs:
    """The watermark, change set and replica for the next sync."""

    def __init__(self, spark: SparkSession, data_dir: str):
        dataset = Dataset(spark, data_dir)
        time_window = TimeWindow(RUN_LOG.stamp, first=dataset.watermark())
        self.watermark = ntz_literal(time_window.first)
        self.changes = capture.changed_rows(
            dataset.read(RUN_LOG, time_window), RUN_LOG, self.watermark
        )
        self.replica = dataset.read(RUN_LOG_REPLICA)


def last_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting watermark for each table's next sync."""
    return capture.get_latest_watermarks(Dataset(spark, data_dir).read(SYNC_CONTROL))


def next_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of the next sync run."""
    return capture.get_next_run_id(Dataset(spark, data_dir).read(SYNC_CONTROL))


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change set with each row labeled as an insert or an update."""
    inputs = _NextSyncInputs(spark, data_dir)
    return merge.with_action(inputs.changes, inputs.replica, RUN_LOG)


def next_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark that the sync would advance to."""
    inputs = _NextSyncInputs(spark, data_dir)
    return capture.compute_next_watermark(inputs.changes, RUN_LOG, inputs.watermark)


def count_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed rows whose key is not in the replica."""
    inputs = _NextSyncInputs(spark, data_dir)
    return merge.count_inserts(inputs.changes, inputs.replica, RUN_LOG)


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed rows whose key is already in the replica."""
    inputs = _NextSyncInputs(spark, data_dir)
    return merge.count_updates(inputs.changes, inputs.replica, RUN_LOG)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarks and row counts that the sync would record."""
    inputs = _NextSyncInputs(spark, data_dir)
    return merge.compute_merge_metrics(
        inputs.changes, inputs.replica, RUN_LOG, inputs.watermark
    )


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica as it would be after upserting the change set."""
    inputs = _NextSyncInputs(spark, data_dir)
    return merge.merge_upsert(inputs.replica, materialize(inputs.changes), RUN_LOG)
