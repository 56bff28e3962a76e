"""Monitoring reports on the control table: run history, failures and backlog."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    when,
    zeroifnull,
)

from tablesync.functions import messages
from tablesync.functions.wallclock import ntz_literal, whole_seconds_between
from tablesync.operators.capture import (
    changed_rows,
    has_status,
    watermark_or_initial,
    get_successful_runs,
)
from tablesync.operators.skew import lookup
from tablesync.schemas import FAILED, SUCCESS
from tablesync.spec import TableSpec


def get_run_history(control: DataFrame) -> DataFrame:
    """Return all runs, newest first. Sorts by run ID because start times can be edited."""
    return control.orderBy(desc("sync_run_id"))


def get_recent_runs(control: DataFrame, limit: int = 20) -> DataFrame:
    return get_run_history(control).limit(limit)


def runs_since(
    control: DataFrame,
    now: datetime,
    period: timedelta = timedelta(hours=24),
    table_name: str | None = None,
) -> DataFrame:
    """Return runs that started strictly after ``now - period``, optionally for one table."""
    recent = control.where(col("sync_start_timestamp") > ntz_literal(now - period))
    if table_name is not None:
        recent = recent.where(col("table_name") == table_name)
    return get_run_history(recent)


def get_failed_runs(control: DataFrame) -> DataFrame:
    return get_run_history(control.where(has_status(FAILED)))


def get_failure_messages(control: DataFrame) -> DataFrame:
    return control.where(has_status(FAILED)).select("sync_run_id", "error_message")


def with_message(control: DataFrame) -> DataFrame:
    """Return finished runs with the result ``message`` reported to the caller."""
    success_message = messages.message_column(messages.SUCCESS_MESSAGE)
    failure_message = messages.message_column(messages.FAILURE_MESSAGE)
    finished = control.where(has_status(SUCCESS, FAILED))
    return finished.withColumn(
        "message", when(has_status(SUCCESS), success_message).otherwise(failure_message)
    )


def run_summary(control: DataFrame) -> DataFrame:
    return with_message(control).select("sync_run_id", "message")


def compute_daily_stats(control: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute finished run counts, row counts and mean duration per start date. Supports streaming."""
    start = col("sync_start_timestamp")
    end = col("sync_end_timestamp")
    return (
        control.where(has_status(SUCCESS, FAILED))
        .groupBy(*by, start.cast("date").alias("sync_date"))
        .agg(
            count("*").alias("total_runs"),
            count_if(has_status(SUCCESS)).alias("success_count"),
            count_if(has_status(FAILED)).alias("failed_count"),
            F.sum("rows_inserted").alias("total_inserted"),
            F.sum("rows_updated").alias("total_updated"),
            avg(whole_seconds_between(start, end)).alias("avg_duration_sec"),
        )
    )


def daily_stats(control: DataFrame) -> DataFrame:
    """Return ``compute_daily_stats`` across all tables, newest date first."""
    return compute_daily_stats(control).orderBy(desc("sync_date"))


def get_source_freshness(source: DataFrame, spec: TableSpec) -> DataFrame:
    return source.agg(F.max(spec.stamp).alias("latest_change"))


def current_watermark(control: DataFrame, table_name: str | None = None) -> DataFrame:
    """Return the maximum watermark for one table or all tables, or null if no run has succeeded."""
    max_watermark = F.max("watermark_to").alias("current_watermark")
    return get_successful_runs(control, table_name).agg(max_watermark)


def count_pending_rows(
    source: DataFrame,
    control: DataFrame,
    spec: TableSpec,
    table_name: str | None = None,
) -> DataFrame:
    """Count source rows with a change timestamp after ``current_watermark``."""
    watermark = watermark_or_initial(current_watermark(control, table_name).scalar())
    return changed_rows(source, spec, watermark).agg(count("*").alias("pending_rows"))


def sync_diagnosis(source: DataFrame, control: DataFrame, spec: TableSpec) -> DataFrame:
    """Report freshness, watermarks and backlog in a single scan of the source.

    The backlog is measured against both the global and the table watermark, because the global
    watermark hides pending rows when other tables are further ahead.
    """
    timestamp = col(spec.stamp)
    global_watermark = current_watermark(control).scalar()
    table_watermark = current_watermark(control, spec.name).scalar()
    return source.agg(
        F.max(timestamp).alias("latest_change"),
        global_watermark.alias("current_watermark"),
        count_if(timestamp > watermark_or_initial(global_watermark)).alias(
            "pending_rows"
        ),
        table_watermark.alias("table_watermark"),
        count_if(timestamp > watermark_or_initial(table_watermark)).alias(
            "table_pending_rows"
        ),
    )


def group_by_error_signature(control: DataFrame) -> DataFrame:
    """Group failed runs by error signature: the error's summary line with names and numbers masked."""
    return (
        control.where(has_status(FAILED))
        .groupBy(messages.error_signature(col("error_message")).alias("signature"))
        .agg(
            count("*").alias("failures"),
            count_distinct("table_name").alias("n_tables"),
            F.min("sync_start_timestamp").alias("first_seen"),
            F.max("sync_start_timestamp").alias("last_seen"),
            F.min("sync_run_id").alias("example_run_id"),
        )
    )


def sync_health(control: DataFrame, tasks: DataFrame, now: datetime) -> DataFrame:
    """Return one status row for each table that has a task or a sync run."""

    def max_over_successful_runs(column: str) -> Column:
        return F.max(when(has_status(SUCCESS), col(column)))

    run_stats = control.groupBy("table_name").agg(
        count("*").alias("attempts"),
        max_by("sync_status", "sync_run_id").alias("last_status"),
        max_over_successful_runs("sync_run_id").alias("last_success_id"),
        max_over_successful_runs("sync_end_timestamp").alias("last_success_at"),
        max_over_successful_runs("watermark_to").alias("watermark"),
    )
    last_successes = run_stats.select("table_name", "last_success_id")
    failures_since_success = (
        lookup(control.where(has_status(FAILED)), last_successes, ["table_name"])
        .where("last_success_id IS NULL OR sync_run_id > last_success_id")
        .groupBy("table_name")
        .agg(count("*").alias("failures_since"))
    )
    return (
        run_stats.join(failures_since_success, "table_name", "left")
        .join(tasks, "table_name", "full")
        .select(
            "table_name",
            "task_state",
            "owner_team",
            zeroifnull("attempts").alias("attempts"),
            "last_status",
            "last_success_at",
            "watermark",
            zeroifnull("failures_since").alias("failures_since"),
            whole_seconds_between(col("watermark"), ntz_literal(now)).alias(
                "watermark_age_sec"
            ),
        )
    )
