"""Attribute writes to sync runs, measure replication lag and diagnose missed writes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from tablesync.functions.rows import first_matching_label
from tablesync.functions.wallclock import ntz_literal, seconds_between
from tablesync.operators.as_of import AsOfJoin
from tablesync.operators.capture import (
    get_last_watermark,
    watermark_or_initial,
    get_successful_runs,
)
from tablesync.operators.intervals import compute_coverage
from tablesync.operators.ordered import in_order, largest
from tablesync.operators.skew import deduplicate_hot_keys
from tablesync.sources.scratch import materialize
from tablesync.spec import TableSpec

_START = "sync_start_timestamp"
_END = "sync_end_timestamp"


def attribute_rows_to_syncs(
    source: DataFrame, control: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the count and first run ID of successful syncs covering each source row's timestamp."""
    watermark_ranges = get_successful_runs(control, spec.name).selectExpr(
        "sync_run_id AS id", "watermark_from AS low", "watermark_to AS high"
    )
    timeline = materialize(compute_coverage(watermark_ranges)).select(
        col("bound").alias(spec.stamp), struct("lowest_id", "intervals").alias("cover")
    )
    source_rows = source.select(*spec.keys, spec.stamp)
    with_coverage = AsOfJoin(
        source_rows, timeline, spec.stamp, spec.keys
    ).last_strictly_before()
    return with_coverage.select(
        *source_rows.columns,
        col("cover.lowest_id").alias("sync_run_id"),
        zeroifnull("cover.intervals").alias("covering_syncs"),
    )


def replication_lag_daily(
    feed: DataFrame, control: DataFrame, spec: TableSpec
) -> DataFrame:
    """Summarize, per commit date, the lag from commit to the end of the next successful sync to start."""
    syncs = (
        get_successful_runs(control, spec.name)
        .dropna(subset=[_START, _END])
        .groupBy(col(_START).alias("committed_at"))
        .agg(min_by(_END, "sync_run_id").alias("synced_at"))
    )
    writes = feed.select("change_id", "committed_at")
    as_of_join = AsOfJoin(
        writes.distinct(), syncs, "committed_at", ["change_id"], like=writes
    )
    lag = col("lag")
    return (
        as_of_join.first_at_or_after()
        .withColumn("lag", seconds_between(col("committed_at"), col("synced_at")))
        .groupBy(col("committed_at").cast("date").alias("commit_date"))
        .agg(
            count("*").alias("writes"),
            count_if(lag.isNull()).alias("unsynced"),
            count_if(lag > 60).alias("over_minute"),
            try_divide(F.sum(lag).cast("double"), count(lag)).alias("avg_lag_sec"),
            F.max(lag).cast("double").alias("max_lag_sec"),
        )
    )


def build_watermark_history(control: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each ``watermark`` advance with the start time (``since``) of its successful sync."""
    run_watermarks = (
        get_successful_runs(control, spec.name)
        .dropna(subset=[_START, "watermark_to"])
        .select(col(_START).alias("since"), "watermark_to")
    )
    max_per_start = run_watermarks.groupBy("since").agg(
        F.max("watermark_to").alias("watermark")
    )
    return (
        in_order(max_per_start, [], ["since"], like=run_watermarks)
        .looking_back(earlier=largest(col("watermark")))
        .rows.where("earlier IS NULL OR watermark > earlier")
        .drop("earlier")
    )


def late_stamps(
    feed: DataFrame, watermark_history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return writes that polling misses: the timestamp is null or not after the watermark at commit."""
    writes = feed.select("change_id", *spec.keys, "committed_at", spec.stamp)
    watermarks = watermark_history.withColumnRenamed("since", "committed_at")
    timestamp = col(spec.stamp)
    watermark = col("watermark")
    causes = {
        "null_stamp": timestamp.isNull(),
        "tie": timestamp == watermark,
        "late": timestamp < watermark,
    }
    return (
        AsOfJoin(
            deduplicate_hot_keys(writes, "change_id"),
            watermarks,
            "committed_at",
            ["change_id"],
        )
        .last_strictly_before()
        .withColumn("watermark", watermark_or_initial(watermark))
        .withColumn("cause", first_matching_label(causes))
        .where("cause IS NOT NULL")
        .distinct()
    )


def lookback_tradeoff(
    feed: DataFrame,
    source: DataFrame,
    control: DataFrame,
    spec: TableSpec,
    lookback_minutes: Sequence[int],
) -> DataFrame:
    """Compare the benefit and cost of each candidate lookback window.

    The benefit is the late and tied writes it would have captured; the cost is the source rows the
    next sync would reread. No lookback window can capture writes with a null timestamp.
    """
    timestamp = col(spec.stamp)
    watermark = ntz_literal(get_last_watermark(control, spec.name))
    lookbacks = [lit(timedelta(minutes=minutes)) for minutes in lookback_minutes]

    def count_per_lookback(window_end: Column) -> Column:
        return array(
            *(count_if(timestamp > window_end - lookback) for lookback in lookbacks)
        )

    reread_counts = (
        source.where(timestamp <= watermark).agg(count_per_lookback(watermark)).scalar()
    )
    late_writes = late_stamps(
        feed, materialize(build_watermark_history(control, spec)), spec
    )
    return (
        late_writes.agg(
            count("*").alias("late"),
            count_per_lookback(col("watermark")).alias("caught"),
        )
        .select("late", posexplode("caught").alias("choice", "writes_caught"))
        .select(
            get(lit(list(lookback_minutes)), "choice").alias("lookback_minutes"),
            "writes_caught",
            (col("late") - col("writes_caught")).alias("writes_missed"),
            get(reread_counts, "choice").alias("rows_read_again"),
        )
    )
