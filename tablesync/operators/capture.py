"""Watermark-based change capture: read the stored watermark and select newer source rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when, zeroifnull

from tablesync.functions.wallclock import ntz_literal
from tablesync.schemas import INITIAL_WATERMARK, SUCCESS
from tablesync.spec import TableSpec


def has_status(*statuses: str) -> Column:
    return col("sync_status").isin(*statuses)


def get_successful_runs(control: DataFrame, table_name: str | None = None) -> DataFrame:
    """Return successful sync runs, optionally filtered to one table."""
    runs = control.where(has_status(SUCCESS))
    return runs if table_name is None else runs.where(col("table_name") == table_name)


def watermark_or_initial(watermark: Column) -> Column:
    return coalesce(watermark, ntz_literal(INITIAL_WATERMARK))


def _max_watermark_where(condition: Column) -> Column:
    # Use the maximum rather than the latest value so a rewound run cannot move the watermark back.
    return watermark_or_initial(F.max(when(condition, col("watermark_to")))).alias(
        "watermark"
    )


def _next_run_id() -> Column:
    return (zeroifnull(F.max("sync_run_id")) + 1).alias("sync_run_id")


def get_latest_watermarks(control: DataFrame) -> DataFrame:
    """Return the starting ``watermark`` for each table's next sync."""
    return control.groupBy("table_name").agg(_max_watermark_where(has_status(SUCCESS)))


def get_last_watermark(control: DataFrame, table_name: str) -> datetime:
    """Collect a table's watermark to the driver, since it determines which source data to read."""
    return (
        get_successful_runs(control, table_name)
        .agg(_max_watermark_where(lit(True)))
        .first()[0]
    )


def get_next_run_id(control: DataFrame) -> DataFrame:
    """Return the next run ID. All tables share one sequence."""
    return control.agg(_next_run_id())


def next_run(control: DataFrame, table_name: str) -> DataFrame:
    """Compute the ID and starting watermark of a table's next run in a single scan."""
    is_table_success = has_status(SUCCESS) & (col("table_name") == table_name)
    return control.agg(_next_run_id(), _max_watermark_where(is_table_success))


def changed_rows(source: DataFrame, spec: TableSpec, watermark: Column) -> DataFrame:
    """Return rows with a change timestamp strictly after the watermark, excluding nulls."""
    return source.where(col(spec.stamp) > watermark)


def compute_next_watermark(
    changes: DataFrame, spec: TableSpec, watermark: Column
) -> DataFrame:
    """Compute the next watermark from the change timestamps. The watermark never decreases."""
    return changes.agg(greatest(F.max(spec.stamp), watermark).alias("watermark_to"))
