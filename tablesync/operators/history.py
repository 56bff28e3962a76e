"""Derive snapshots, version history and audit trails from the change feed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    max_by,
    struct,
    when,
)

from tablesync.functions.rows import all_matching_labels
from tablesync.functions.wallclock import (
    format_timestamp_micros,
    micros_between,
    ntz_literal,
)
from tablesync.operators.ordered import (
    OrderedRows,
    adjacent_value,
    in_order,
    largest,
    total,
)
from tablesync.operators.skew import deduplicate_hot_keys
from tablesync.spec import Field, TableSpec


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order, using partial aggregation."""
    max_row = max_by(struct(*df.columns), struct(*order_by)).alias("_row")
    return df.groupBy(*keys).agg(max_row).select("_row.*")


def get_latest_writes(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Reconstruct the table from the latest write for each key."""
    return get_max_row_per_key(
        feed.drop("committed_at"), spec.keys, ["change_id"]
    ).drop("change_id")


def get_snapshot_as_of(feed: DataFrame, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot based on commit times rather than change timestamps."""
    return get_latest_writes(
        feed.where(col("committed_at") <= ntz_literal(as_of)), spec
    )


def _order_feed_by_key(feed: DataFrame, spec: TableSpec) -> OrderedRows:
    """Order each key's writes so duplicates are adjacent and can be skipped with no extra shuffle."""
    return in_order(deduplicate_hot_keys(feed, "change_id"), spec.keys, ["change_id"])


def _get_content_fields(spec: TableSpec) -> list[Field]:
    """Return all fields except the keys, change timestamp and writer."""
    excluded = {*spec.keys, spec.stamp, spec.writer}
    return [field for field in spec.fields if field.name not in excluded]


def _get_content_changes(feed: DataFrame, spec: TableSpec) -> OrderedRows:
    """Return writes that changed content, with ``before`` (initially null) and ``after`` structs."""
    content_columns = [field.name for field in _get_content_fields(spec)]
    packed = feed.withColumn("after", struct(*content_columns)).drop(*content_columns)
    writes = _order_feed_by_key(packed, spec).looking_back(
        before=adjacent_value(col("after"))
    )
    return writes.where(~col("after").eqNullSafe(col("before")))


def build_version_history(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history, with a null ``valid_to`` for each key's current version.

    Writes that change only the timestamp or writer do not create a new version.
    """
    versions = _get_content_changes(feed, spec).scan(
        back={"earlier_versions": total(lit(1))},
        ahead={"valid_to": adjacent_value(col("committed_at"))},
    )
    return versions.rows.select("*", "after.*").select(
        *spec.columns,
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        col("committed_at").alias("valid_from"),
        "valid_to",
    )


def change_field_audit(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    fields = _get_content_fields(spec)
    before, after = col("before"), col("after")
    changed_columns = all_matching_labels(
        {f.name: ~before[f.name].eqNullSafe(after[f.name]) for f in fields}
    )

    def format_changed_value(row: Column) -> Column:
        def format_field(field: Field) -> Column:
            value = row[field.name]
            return (
                format_timestamp_micros(value)
                if field.type == "timestamp_ntz"
                else value.cast("string")
            )

        return coalesce(
            *(when(col("column_name") == f.name, format_field(f)) for f in fields)
        )

    return (
        _get_content_changes(feed, spec)
        .rows.where(before.isNotNull())
        .withColumn("changed", changed_columns)
        .withColumn("column_name", explode_outer("changed"))
        .select(
            "change_id",
            "column_name",
            *spec.keys,
            "committed_at",
            writer_column(spec).alias("changed_by"),
            format_changed_value(before).alias("old_value"),
            format_changed_value(after).alias("new_value"),
        )
    )


def writer_column(spec: TableSpec) -> Column:
    """Return the writer account column, or a null column if the table has none."""
    return col(spec.writer) if spec.writer else lit(None).cast("string").alias("writer")


def timestamp_lag_micros(spec: TableSpec) -> Column:
    """Return the lag from a write's change timestamp to its commit time, in microseconds."""
    return micros_between(col(spec.stamp), col("committed_at"))


def stamp_reliability(
    feed: DataFrame, spec: TableSpec, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Report how reliable each writer's change timestamps are for watermark-based polling.

    A timestamp should be non-null, later than the key's previous timestamps, no later than the
    commit time, and at most ``tolerance`` before it.
    """
    timestamp = col(spec.stamp)
    delay = col("delay")
    writes = feed.select(
        writer_column(spec), *spec.keys, "change_id", "committed_at", timestamp
    )
    return (
        _order_feed_by_key(writes, spec)
        .looking_back(
            earlier_stamp=largest(timestamp),
            previous_id=adjacent_value(col("change_id")),
        )
        .rows.where("change_id IS DISTINCT FROM previous_id")
        .withColumn("delay", timestamp_lag_micros(spec))
        .groupBy(writes.columns[0])
        .agg(
            count("*").alias("writes"),
            count_if(timestamp.isNull()).alias("null_stamps"),
            count_if(timestamp <= col("earlier_stamp")).alias("not_advanced"),
            count_if(delay > tolerance // timedelta(microseconds=1)).alias("behind"),
            count_if(delay < 0).alias("ahead"),
            F.min(delay).alias("min_delay_us"),
            F.max(delay).alias("max_delay_us"),
        )
    )
