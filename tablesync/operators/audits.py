"""Audit the control table for broken watermark chains, overlaps, outages, schedule gaps and stalls.

Most checks scan each table's attempts in order. One busy table can heavily skew the control
table, so they use ``ordered`` rather than a window partitioned by table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    try_add,
    when,
)

from tablesync.functions.rows import all_matching_labels, any_of, first_matching_label
from tablesync.functions.wallclock import (
    MICROS_PER_SECOND,
    micros_between,
    ntz_literal,
    whole_seconds_between,
)
from tablesync.operators.capture import (
    has_status,
    watermark_or_initial,
    get_successful_runs,
)
from tablesync.operators.ordered import (
    OrderedRows,
    in_order,
    largest,
    nearest_non_null,
    total,
)
from tablesync.operators.skew import lookup
from tablesync.schemas import COUNTERS, FAILED, RUNNING, STARTED, SUCCESS

_START_COLUMN = "sync_start_timestamp"
_END_COLUMN = "sync_end_timestamp"


def order_attempts(attempts_df: DataFrame) -> OrderedRows:
    return in_order(attempts_df, ["table_name"], ["sync_run_id"])


def watermark_chain_audit(control_df: DataFrame) -> DataFrame:
    """Find successful attempts whose watermarks are missing, reversed or not contiguous per table."""
    start = col("watermark_from")
    end = col("watermark_to")
    expected = col("expected_from")
    findings = {
        "missing": start.isNull() | end.isNull(),
        "rewind": end < start,
        "gap": start > expected,
        "overlap": start < expected,
    }
    ordered_runs = order_attempts(get_successful_runs(control_df)).looking_back(
        reached=largest(end)
    )
    return (
        ordered_runs.rows.withColumn(
            "expected_from", watermark_or_initial(col("reached"))
        )
        .withColumn("finding", first_matching_label(findings))
        .where("finding IS NOT NULL")
        .select("sync_run_id", "table_name", expected, start, end, "finding")
    )


def control_row_audit(control_df: DataFrame) -> DataFrame:
    """Return one row for each attempt and consistency ``rule`` it violates."""
    start = col(_START_COLUMN)
    end = col(_END_COLUMN)
    succeeded = col("sync_status").eqNullSafe(SUCCESS)
    has_invalid_counter = any_of(isnull(name) | (col(name) < 0) for name in COUNTERS)
    counts_match = try_add("rows_inserted", "rows_updated").eqNullSafe(
        col("rows_processed")
    )
    rules = {
        "unknown_status": isnull("sync_status") | ~has_status(RUNNING, SUCCESS, FAILED),
        "missing_time": start.isNull() | (has_status(SUCCESS, FAILED) & end.isNull()),
        "negative_duration": end < start,
        "counter_mismatch": succeeded & (has_invalid_counter | ~counts_match),
        "stray_watermark": isnotnull("watermark_to") & ~succeeded,
        "missing_error": has_status(FAILED)
        & (coalesce("error_message", lit("")) == ""),
    }
    return control_df.select(
        "sync_run_id", explode(all_matching_labels(rules)).alias("rule"), "table_name"
    )


def find_overlapping_syncs(control_df: DataFrame) -> DataFrame:
    """Find attempts that started while earlier attempts on the same table were still running.

    A sweep line over starts (+1) and ends (-1) counts open attempts without a self-join. Ends sort
    first on ties, so adjacent intervals do not overlap. Attempts without an end never count as open.
    """

    def build_events(df: DataFrame, time_col: str, delta: Column) -> DataFrame:
        event_cols = {
            "time": col(time_col),
            "is_start": lit(time_col == _START_COLUMN),
            "step": delta,
        }
        return df.withColumns(event_cols).select(
            "table_name", "sync_run_id", _END_COLUMN, *event_cols
        )

    has_duration = col(_END_COLUMN) > col(_START_COLUMN)
    starts_df = build_events(
        control_df.where(isnotnull(_START_COLUMN)), _START_COLUMN, when(has_duration, 1)
    )
    ends_df = build_events(control_df.where(has_duration), _END_COLUMN, lit(-1))
    ordered_events = in_order(
        starts_df.union(ends_df), ["table_name"], ["time", "is_start", "sync_run_id"]
    )
    with_open_counts = ordered_events.looking_back(
        open_attempts=total(col("step")), busy_until=largest(col(_END_COLUMN))
    )
    return with_open_counts.rows.where("is_start AND open_attempts > 0").select(
        "sync_run_id",
        "table_name",
        col("time").alias(_START_COLUMN),
        "open_attempts",
        "busy_until",
    )


def failure_outages(control_df: DataFrame) -> DataFrame:
    """Group each table's consecutive failures into outages, keyed by the next successful attempt."""
    recovery = when(has_status(SUCCESS), struct("sync_run_id", _END_COLUMN))
    finished_attempts = order_attempts(control_df.where(has_status(SUCCESS, FAILED)))
    failures_df = finished_attempts.looking_ahead(
        recovery=nearest_non_null(recovery)
    ).rows.where(has_status(FAILED))
    outages_df = failures_df.groupBy("table_name", "recovery").agg(
        F.min("sync_run_id").alias("first_run_id"),
        min_by(_START_COLUMN, "sync_run_id").alias("started_at"),
        count("*").alias("failures"),
        min_by("error_message", "sync_run_id").alias("first_error"),
    )
    recovered_at = col("recovery")[_END_COLUMN]
    return outages_df.select(
        "first_run_id",
        "table_name",
        "started_at",
        "failures",
        "first_error",
        col("recovery.sync_run_id").alias("recovered_by"),
        recovered_at.alias("recovered_at"),
        whole_seconds_between(col("started_at"), recovered_at).alias("outage_sec"),
    )


def find_schedule_gaps(
    control_df: DataFrame, tasks_df: DataFrame, now: datetime
) -> DataFrame:
    """Find gaps of more than 1.5 schedule intervals between a task's consecutive start times.

    For a task in the started state, a gap from its last start until ``now`` is marked ``ongoing``.
    """
    starts_df = control_df.where(isnotnull(_START_COLUMN)).selectExpr(
        "table_name", f"{_START_COLUMN} AS gap_start"
    )
    ordered_starts = in_order(
        starts_df.distinct(), ["table_name"], ["gap_start"], like=starts_df
    )
    intervals_df = ordered_starts.looking_ahead(
        next_start=nearest_non_null(col("gap_start"))
    ).rows
    schedules_df = tasks_df.where("schedule_minutes > 0").select(
        "table_name",
        when(col("task_state") == STARTED, ntz_literal(now)).alias("expected_until"),
        (col("schedule_minutes").cast("bigint") * 60 * MICROS_PER_SECOND).alias(
            "period"
        ),
    )
    return (
        lookup(intervals_df, schedules_df, ["table_name"], "inner", like=starts_df)
        .withColumn("gap_end", coalesce("next_start", "expected_until"))
        .withColumn("gap", micros_between(col("gap_start"), col("gap_end")))
        .where("2 * gap > 3 * period")
        .select(
            "table_name",
            "gap_start",
            "gap_end",
            expr("(2 * gap + period) div (2 * period) - 1").alias("missed_ticks"),
            isnull("next_start").alias("ongoing"),
        )
    )


def stalled_watermarks(control_df: DataFrame, min_idle_runs: int = 5) -> DataFrame:
    """Find streaks of at least ``min_idle_runs`` successful runs with an unchanged watermark."""
    is_idle = (col("watermark_from") == col("watermark_to")).eqNullSafe(True)
    successful_runs = order_attempts(get_successful_runs(control_df))
    with_stall_end = successful_runs.looking_ahead(
        ended_by=nearest_non_null(when(~is_idle, col("sync_run_id")))
    )
    stalls_df = (
        with_stall_end.rows.where(is_idle)
        .groupBy("table_name", "ended_by")
        .agg(
            F.min("sync_run_id").alias("first_run_id"),
            F.max("sync_run_id").alias("last_run_id"),
            count("*").alias("idle_runs"),
            min_by("watermark_to", "sync_run_id").alias("watermark"),
            min_by(_START_COLUMN, "sync_run_id").alias("started_at"),
            max_by(_START_COLUMN, "sync_run_id").alias("last_seen_at"),
        )
    )
    return stalls_df.where(col("idle_runs") >= min_idle_runs).select(
        "first_run_id",
        "table_name",
        "last_run_id",
        "idle_runs",
        "watermark",
        "started_at",
        "last_seen_at",
        isnull("ended_by").alias("ongoing"),
    )
