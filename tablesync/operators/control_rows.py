"""Bulk control table operations: apply a journal, close abandoned runs and find expired runs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, min_by, struct, when

from tablesync.functions.wallclock import ntz_literal
from tablesync.operators.capture import has_status, get_successful_runs
from tablesync.schemas import COUNTERS, FAILED, RUNNING, SUCCESS, SYNC_CONTROL
from tablesync.sources.typed import apply_defaults

ABANDONED = "abandoned"

# Columns updated for each terminal status, in addition to the status and end timestamp.
_COLUMNS_BY_STATUS = {SUCCESS: ("watermark_to", *COUNTERS), FAILED: ("error_message",)}


def first_entry(status: str, *columns: str | Column) -> Column:
    """Aggregate to a struct of ``columns`` from the first journal entry with ``status``, or null."""
    return min_by(struct(*columns), when(has_status(status), col("entry_id")))


def aggregate_journal(journal: DataFrame) -> DataFrame:
    """Return one row per run with its first start entry and last entry for each terminal status.

    This captures the same state as replaying the entries in order, and is unaffected by
    out-of-order or duplicate delivery.
    """

    def last_entry(statuses: tuple[str, ...], *columns: str | Column) -> Column:
        return max_by(struct(*columns), when(has_status(*statuses), col("entry_id")))

    end_time = col("written_at").alias("sync_end_timestamp")
    return journal.groupBy("sync_run_id").agg(
        first_entry(RUNNING, "table_name", "watermark_from", "written_at").alias(
            "opened"
        ),
        last_entry((SUCCESS, FAILED), "sync_status", end_time).alias("closed"),
        *(
            last_entry((status,), *columns).alias(status)
            for status, columns in _COLUMNS_BY_STATUS.items()
        ),
    )


def apply_journal(control: DataFrame, run_updates: DataFrame) -> DataFrame:
    """Apply ``aggregate_journal`` output, ignoring terminal entries for runs that never started."""
    new_runs = (
        run_updates.where("opened IS NOT NULL")
        .select("sync_run_id", "opened.*")
        .join(control, "sync_run_id", "left_anti")
    )
    all_runs = control.unionByName(
        apply_defaults(new_runs, SYNC_CONTROL, now=col("written_at"))
    )
    columns_by_entry = {
        "closed": ("sync_status", "sync_end_timestamp"),
        **_COLUMNS_BY_STATUS,
    }
    assignments = {
        column: when(isnull(entry), col(column)).otherwise(col(entry)[column])
        for entry, columns in columns_by_entry.items()
        for column in columns
    }
    updated = all_runs.join(
        run_updates.drop("opened"), "sync_run_id", "left"
    ).withColumns(assignments)
    return updated.select(*SYNC_CONTROL.columns)


def is_abandoned(now: datetime, timeout: timedelta) -> Column:
    """Check whether a run is still running and has exceeded ``timeout`` or has no start time."""
    start = col("sync_start_timestamp")
    return has_status(RUNNING) & (start.isNull() | (start < ntz_literal(now - timeout)))


def close_abandoned(control: DataFrame, now: datetime, timeout: timedelta) -> DataFrame:
    abandoned = is_abandoned(now, timeout)
    updates = {
        "sync_status": FAILED,
        "sync_end_timestamp": ntz_literal(now),
        "error_message": ABANDONED,
    }
    return control.withColumns(
        {
            name: when(abandoned, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def find_expired_runs(control: DataFrame, cutoff: datetime) -> DataFrame:
    """Return finished runs that started before ``cutoff`` and that no later sync depends on.

    Excludes the run holding each table's watermark and the run with the highest ID.
    """
    watermark_run_ids = (
        get_successful_runs(control)
        .where("watermark_to IS NOT NULL")
        .groupBy("table_name")
        .agg(F.max(struct("watermark_to", "sync_run_id")).alias("holder"))
        .select("holder.sync_run_id")
    )
    max_run_id = control.agg(F.max("sync_run_id")).scalar()
    return (
        control.where(has_status(SUCCESS, FAILED))
        .where(
            (col("sync_start_timestamp") < ntz_literal(cutoff))
            & (col("sync_run_id") < max_run_id)
        )
        .join(watermark_run_ids, "sync_run_id", "left_anti")
    )
