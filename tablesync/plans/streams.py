"""Plans that backfill the streaming jobs from stored tables and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.jobs.control import init_control
from tablesync.plans.dataset import Dataset
from tablesync.schemas import (
    INSERT_REQUESTS,
    RUN_LOG,
    RUN_LOG_CHANGES,
    RUN_LOG_EVENTS,
    RUN_LOG_REPLICA,
    SYNC_CONTROL,
    SYNC_JOURNAL,
    SYNC_TASKS,
)
from tablesync.streaming import attempts, events, replication, requests, writes


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire change feed in micro-batches and return the replica."""
    data = Dataset(spark, data_dir)
    feed = data.stream(RUN_LOG_CHANGES)
    replica = data.writable(RUN_LOG_REPLICA)
    control = init_control(data.new_table(SYNC_CONTROL.name))
    replication.sync_stream(
        feed, replica, control, RUN_LOG, data.catch_up
    ).awaitTermination()
    return replica.read().select(*RUN_LOG.columns)


def sync_stream_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all insert, update and delete events in the feed and return the replica."""
    data = Dataset(spark, data_dir)
    feed = data.stream(RUN_LOG_EVENTS)
    replica = data.writable(RUN_LOG_REPLICA)
    state = data.new_table("last_events")
    control = init_control(data.new_table(SYNC_CONTROL.name))
    events.sync_events(
        feed, replica, state, control, RUN_LOG, data.catch_up
    ).awaitTermination()
    return replica.read().select(*RUN_LOG.columns)


def stream_load_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid insert requests as typed, deduplicated rows."""
    data = Dataset(spark, data_dir)
    stream = data.stream(INSERT_REQUESTS)
    staging = data.new_table("staging")
    quarantine = data.new_table("quarantine")
    requests.stage_requests(
        stream, staging, quarantine, RUN_LOG, data.catch_up
    ).awaitTermination()
    return staging.read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per failed attempt in the journal, assigned to the table's owner team."""
    data = Dataset(spark, data_dir)
    journal = data.stream(SYNC_JOURNAL)
    tasks = data.read(SYNC_TASKS)
    alerts = data.new_table("alerts")
    attempts.raise_failure_alerts(
        journal, lambda: tasks, alerts, data.catch_up
    ).awaitTermination()
    return alerts.read()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's failures into incidents using a 30-minute session gap."""
    data = Dataset(spark, data_dir)
    control = data.stream(SYNC_CONTROL)
    incidents = data.new_table("incidents")
    attempts.track_failure_bursts(control, incidents, data.catch_up).awaitTermination()
    return incidents.read()


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sync statistics per table."""
    data = Dataset(spark, data_dir)
    control = data.stream(SYNC_CONTROL)
    report = data.new_table("daily_stats")
    attempts.track_daily_stats(control, report, data.catch_up).awaitTermination()
    return report.read()


def stream_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync attempts in the journal that did not finish within one minute."""
    data = Dataset(spark, data_dir)
    journal = data.stream(SYNC_JOURNAL)
    overdue = data.new_table("overdue")
    attempts.track_overdue_runs(journal, overdue, data.catch_up).awaitTermination()
    return overdue.read()


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log's write volume by hour and domain."""
    data = Dataset(spark, data_dir)
    feed = data.stream(RUN_LOG_CHANGES)
    report = data.new_table("change_volume")
    state = data.new_table("counted_writes")
    query = writes.track_change_volume(
        feed, report, state, RUN_LOG, "domain_id", data.catch_up
    )
    query.awaitTermination()
    return report.read().withColumnRenamed("changed_rows", "changed_runs")


def stream_late_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return writes that polling misses because their timestamps arrived behind the watermark."""
    data = Dataset(spark, data_dir)
    feed = data.stream(RUN_LOG_CHANGES)
    control = data.read(SYNC_CONTROL)
    late_writes = data.new_table("late_stamps")
    query = writes.flag_late_timestamps(
        feed, lambda: control, late_writes, RUN_LOG, data.catch_up
    )
    query.awaitTermination()
    return late_writes.read()
