"""Streaming monitors for sync attempts: alerts, overdue attempts, incidents and daily stats."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.messages import FAILURE_MESSAGE, message_column
from tablesync.functions.rows import first_matching_label
from tablesync.functions.wallclock import ntz_literal
from tablesync.jobs.arranging import compact
from tablesync.operators.capture import has_status
from tablesync.operators.control_rows import first_entry
from tablesync.operators.monitoring import compute_daily_stats
from tablesync.operators.ordered import in_order, largest, total
from tablesync.operators.skew import lookup
from tablesync.schemas import FAILED, RUNNING, SUCCESS
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import Table
from tablesync.streaming.sinks import (
    MicroBatch,
    StreamOptions,
    for_each_batch,
    upsert_aggregate,
)

UNASSIGNED = "unassigned"


def track_daily_stats(
    control: DataFrame, report: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert daily per-table stats into ``report`` from a stream of finished control rows."""
    stats_df = compute_daily_stats(control, by=["table_name"])
    return upsert_aggregate(stats_df, report, ["sync_date", "table_name"], options)


def raise_failure_alerts(
    journal: DataFrame,
    read_tasks: Callable[[], DataFrame],
    alerts: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert exactly one alert per failed attempt, assigned to the team that owns its table.

    If an earlier failure entry for the attempt arrives late, the alert is updated in place.
    """
    first_failures_df = (
        journal.where(has_status(FAILED))
        .groupBy("sync_run_id")
        .agg(
            first_entry(FAILED, "table_name", "written_at", "error_message").alias(
                "entry"
            )
        )
        .select("sync_run_id", "entry.*")
    )

    def build_alerts(failures_df: DataFrame) -> DataFrame:
        return (
            lookup(
                failures_df,
                read_tasks().select("table_name", "owner_team"),
                ["table_name"],
            )
            .fillna({"owner_team": UNASSIGNED, "error_message": ""})
            .select(
                "sync_run_id",
                "table_name",
                col("written_at").alias("failed_at"),
                "owner_team",
                message_column(FAILURE_MESSAGE).alias("message"),
            )
        )

    return upsert_aggregate(
        first_failures_df, alerts, ["sync_run_id"], options, build_alerts
    )


def track_overdue_runs(
    journal: DataFrame,
    overdue: Table,
    options: StreamOptions,
    allowed: timedelta = timedelta(minutes=1),
) -> StreamingQuery:
    """Maintain a table of attempts that are still ``unclosed`` or were ``slow`` to close.

    An attempt is removed once an entry shows that it closed within ``allowed``, even if that entry
    arrives long after, or before, the opening entry.
    """
    attempts_df = journal.groupBy("sync_run_id").agg(
        first_entry(RUNNING, "table_name", col("written_at").alias("opened_at")).alias(
            "opened"
        ),
        F.min(when(has_status(SUCCESS, FAILED), col("written_at"))).alias("closed_at"),
    )
    overdue_conditions = {
        "unclosed": isnull("closed_at"),
        "slow": col("closed_at") - col("opened_at") > lit(allowed),
    }

    def filter_overdue(updated_df: DataFrame) -> DataFrame:
        return (
            updated_df.where("opened IS NOT NULL")
            .select("sync_run_id", "opened.*", "closed_at")
            .withColumn("finding", first_matching_label(overdue_conditions))
            .where("finding IS NOT NULL")
        )

    return upsert_aggregate(
        attempts_df, overdue, ["sync_run_id"], options, filter_overdue
    )


def track_failure_bursts(
    control: DataFrame,
    incidents: Table,
    options: StreamOptions,
    quiet: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each table's failures into incidents, grouping those less than ``quiet`` apart.

    Each new failure starts as its own incident and is merged with the existing ones, so a late
    failure can bridge two incidents. Session windows would require a watermark for that.
    """

    def merge_failures(batch: MicroBatch) -> None:
        state = incidents.state_or_empty(batch.rows.schema)
        if batch.is_applied_to(state):
            return
        with Scratch(incidents.spark) as scratch:
            new_df = scratch.keep(batch.rows)
            earliest, latest = new_df.agg(
                F.min("first_failure"), F.max("last_failure")
            ).first()
            is_within_gap = (
                _is_within_incident_gap(earliest, latest, quiet)
                if earliest
                else lit(False)
            )
            files = state.files_of(state.located().where(is_within_gap))
            existing_df = state.read(files)
            merged_df = merge_incidents(
                existing_df.where(is_within_gap).union(new_df), quiet
            )
            state.rewrite(
                files,
                existing_df.where(~is_within_gap).union(merged_df),
                batch.progress,
            )
        compact(incidents, ["last_failure"])

    failures_df = control.where(
        has_status(FAILED) & isnotnull("sync_start_timestamp")
    ).selectExpr(
        "table_name",
        "sync_start_timestamp AS first_failure",
        "sync_start_timestamp AS last_failure",
        "1L AS failures",
        "sync_run_id AS first_run_id",
    )
    return for_each_batch(failures_df, merge_failures, options)


def _is_within_incident_gap(
    earliest: datetime, latest: datetime, quiet: timedelta
) -> Column:
    """Return a predicate for stored incidents that failures in the time range could belong to."""
    ends_within_gap = ntz_literal(earliest) - col("last_failure") < lit(quiet)
    return ends_within_gap & (col("first_failure") - ntz_literal(latest) < lit(quiet))


def merge_incidents(incidents: DataFrame, quiet: timedelta) -> DataFrame:
    """Merge each table's incidents that overlap or are less than ``quiet`` apart."""
    is_same_incident = col("first_failure") - col("reach") < lit(quiet)
    return (
        in_order(incidents, ["table_name"], ["first_failure", "first_run_id"])
        .looking_back(reach=largest(col("last_failure")))
        .looking_ahead(later_incidents=total(when(is_same_incident, 0).otherwise(1)))
        .rows.groupBy("table_name", "later_incidents")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failures").alias("failures"),
            F.min("first_run_id").alias("first_run_id"),
        )
        .drop("later_incidents")
    )
