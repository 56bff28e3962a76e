"""Incrementally maintain a daily summary of the run log replica."""

from datetime import date, datetime, time
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tablesync.jobs.editing import replace_keys
from tablesync.operators.skew import join_null_safe
from tablesync.schemas import RUN_LOG
from tablesync.sources.scratch import Scratch
from tablesync.sources.time_window import TimeWindow
from tablesync.sources.table import IDENTITY, Table, compute_net_file_changes

_GROUP_COLUMNS = ("start_date", "domain_id", "pipeline_run_status")
_START_COLUMN = "pipeline_start_dt"


def summarise(runs_df: DataFrame) -> DataFrame:
    """Compute row count, ended run count and latest timestamp per start date, domain and status."""
    return (
        runs_df.withColumn("start_date", col(_START_COLUMN).cast("date"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count("*").alias("n_rows"),
            count("pipeline_end_dt").alias("n_ended"),
            F.max(RUN_LOG.stamp).alias("latest_change"),
        )
    )


def refresh_summary(replica: Table, summary: Table) -> None:
    """Refresh the summary to the replica's latest version, creating it if it does not exist.

    The summary tracks the last version it processed, so one call catches up on any number of syncs.
    Affected groups are recomputed, since a max timestamp cannot be retracted when a row is removed.
    """
    replica_state = replica.state()
    summary_state = summary.state_or_empty(
        summarise(replica_state.read(files=())).schema
    )
    replica_id = replica_state.notes[IDENTITY]
    version_lag = replica_state.version - summary_state.notes.get(replica_id, 0)
    notes = {replica_id: replica_state.version}
    commits = (
        list(islice(replica_state.writes(), version_lag))
        if replica_id in summary_state.notes
        else []
    )
    if len(commits) < version_lag:
        summary_state.replace_all(summarise(replica_state.read()), notes)
    elif commits:
        with Scratch(summary.spark) as scratch:
            affected_df = scratch.keep(
                _find_affected_groups(
                    *map(replica_state.read, compute_net_file_changes(commits))
                )
            )
            window_summary_df = summarise(
                replica_state.read(window=_get_date_window(affected_df))
            )
            recomputed_df = join_null_safe(
                window_summary_df, affected_df, _GROUP_COLUMNS, "left_semi"
            )
            replace_keys(summary_state, affected_df, recomputed_df, notes)


def _find_affected_groups(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Return the groups whose aggregates differ between the removed and added files."""
    aggregates_df = summarise(removed_df).union(summarise(added_df))
    unmatched_df = (
        aggregates_df.groupBy(*aggregates_df.columns).count().where("count = 1")
    )
    return unmatched_df.select(*_GROUP_COLUMNS).distinct()


def _get_date_window(groups_df: DataFrame) -> TimeWindow:
    day = col("start_date")
    min_date, max_date, has_null = groups_df.agg(
        F.min(day), F.max(day), count_if(day.isNull()) > 0
    ).first()
    start = datetime.combine(min_date or date.min, time.min)
    end = datetime.combine(max_date or date.min, time.max)
    return TimeWindow(_START_COLUMN, start, end, has_null)
