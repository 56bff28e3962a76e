"""Compute a sync's backlog over time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tablesync.functions.wallclock import ntz_literal, add_hours, seconds_between
from tablesync.operators.capture import watermark_or_initial, get_successful_runs
from tablesync.operators.ordered import in_order, largest, with_count_below
from tablesync.schemas import INITIAL_WATERMARK
from tablesync.spec import TableSpec


def generate_hours(
    spark: SparkSession, start: datetime, num_hours: int, time_col: str
) -> DataFrame:
    """Generate ``num_hours`` consecutive wall-clock hours with an ``hour`` index and a timestamp."""
    return spark.range(num_hours).select(
        col("id").cast("int").alias("hour"),
        add_hours(ntz_literal(start), col("id")).alias(time_col),
    )


def backlog_timeline(
    feed_df: DataFrame,
    control_df: DataFrame,
    spec: TableSpec,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the watermark and pending writes for every hour from ``start`` to ``end``.

    The watermark never decreases, so each write is pending for one contiguous interval: from its
    commit until the watermark reaches its timestamp. Writes are aggregated by interval before
    exploding into hours, so the exploded size depends on the report's length, not the feed's size.
    """
    num_hours = (end - start) // timedelta(hours=1) + 1
    hours_df = generate_hours(feed_df.sparkSession, start, num_hours, "as_of")
    watermarks_df = _with_watermark(
        hours_df, get_successful_runs(control_df, spec.name), start
    )
    pending_df = (
        _aggregate_pending_intervals(
            feed_df.where(col("committed_at") <= ntz_literal(end)),
            watermarks_df,
            spec,
            start,
            num_hours,
        )
        .withColumn("hour", explode(sequence("enters", col("leaves") - 1)))
        .groupBy("hour")
        .agg(F.sum("writes").alias("writes"), F.min("oldest").alias("oldest_pending"))
    )
    return watermarks_df.join(pending_df, "hour", "left").select(
        "as_of",
        watermark_or_initial(col("watermark")).alias("watermark"),
        zeroifnull("writes").alias("pending_writes"),
        "oldest_pending",
    )


def _hour_at_or_after(time_col: str, start: datetime) -> Column:
    elapsed_hours = ceil(seconds_between(ntz_literal(start), col(time_col)) / 3600)
    return greatest(elapsed_hours, lit(0)).cast("int")


def _with_watermark(
    hours_df: DataFrame, syncs_df: DataFrame, start: datetime
) -> DataFrame:
    """Add the highest ``watermark`` of the syncs completed by each hour, or null if there are none."""
    hourly_max_df = (
        syncs_df.where("sync_end_timestamp IS NOT NULL")
        .groupBy(_hour_at_or_after("sync_end_timestamp", start).alias("hour"))
        .agg(F.max("watermark_to").alias("reached"))
    )
    return (
        in_order(
            hours_df.join(hourly_max_df, "hour", "left"), [], ["hour"], like=hours_df
        )
        .looking_back(earlier=largest(col("reached")))
        .rows.select(
            *hours_df.columns, greatest("reached", "earlier").alias("watermark")
        )
    )


def _aggregate_pending_intervals(
    feed_df: DataFrame,
    watermarks_df: DataFrame,
    spec: TableSpec,
    start: datetime,
    num_hours: int,
) -> DataFrame:
    """Aggregate ``writes`` and their ``oldest`` commit by backlog entry and exit hour."""
    # The array has at most one element per report hour, regardless of table size.
    sorted_watermarks = watermarks_df.agg(
        sort_array(collect_list("watermark"))
    ).scalar()
    timestamp = col(spec.stamp)
    hours_without_sync = num_hours - size("ladder")
    entry_hour = greatest(
        _hour_at_or_after("committed_at", start),
        when(timestamp <= ntz_literal(INITIAL_WATERMARK), hours_without_sync),
    )
    writes_df = feed_df.where(timestamp.isNotNull()).select(
        "change_id", "committed_at", timestamp
    )
    return (
        with_count_below(
            writes_df.withColumn("ladder", sorted_watermarks),
            "rung",
            col("ladder"),
            timestamp,
            num_hours,
        )
        .withColumns({"enters": entry_hour, "leaves": hours_without_sync + col("rung")})
        .where("enters < leaves")
        .groupBy("enters", "leaves")
        .agg(
            count_distinct("change_id").alias("writes"),
            F.min("committed_at").alias("oldest"),
        )
    )
