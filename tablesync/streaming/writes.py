"""Change feed monitoring: change volume and late changes that polling would miss."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tablesync.functions.wallclock import hour_start
from tablesync.jobs.arranging import compact
from tablesync.jobs.editing import (
    append_missing_rows,
    find_files_with_keys,
    scan_candidate_rows,
)
from tablesync.operators.lag import late_stamps, build_watermark_history
from tablesync.operators.skew import join_null_safe
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import Table
from tablesync.spec import TableSpec
from tablesync.streaming.sinks import MicroBatch, StreamOptions, for_each_batch


def flag_late_timestamps(
    change_feed: DataFrame,
    read_control: Callable[[], DataFrame],
    target: Table,
    spec: TableSpec,
    options: StreamOptions,
) -> StreamingQuery:
    """Idempotently append changes whose timestamp was behind the watermark at commit time."""

    def append_late_changes(batch: MicroBatch) -> None:
        with Scratch(target.spark) as scratch:
            watermarks_df = scratch.keep(build_watermark_history(read_control(), spec))
            late_df = scratch.keep(late_stamps(batch.rows, watermarks_df, spec))
            append_missing_rows(target, late_df, ["change_id"])
        compact(target, ["change_id"])

    timestamps_df = change_feed.select(
        "change_id", "committed_at", *spec.keys, spec.stamp
    )
    return for_each_batch(timestamps_df, append_late_changes, options)


def track_change_volume(
    change_feed: DataFrame,
    report: Table,
    ledger: Table,
    spec: TableSpec,
    group_by: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain exact write, distinct-row and timestamp metrics per hour and ``group_by`` value.

    ``ledger`` stores the changes already counted. Each batch is deduplicated against only the
    ledger rows for the hours it covers, and new changes are added to the report. The report is
    committed first, with the batch ID, so a restart between the two writes neither loses nor
    double-counts changes.
    """
    group_keys = ["hour_start", group_by]
    row_keys = [*group_keys, *spec.keys]

    def compute_metrics(new_df: DataFrame, seen_df: DataFrame) -> DataFrame:
        seen_keys_df = (
            seen_df.select(*row_keys).distinct().withColumn("changed_rows", lit(0))
        )
        per_key_df = new_df.groupBy(*row_keys).agg(
            count("*").alias("writes"),
            count_if(isnull(spec.stamp)).alias("null_stamps"),
            F.max(spec.stamp).alias("latest_stamp"),
        )
        return join_null_safe(per_key_df, seen_keys_df, row_keys, "left").select(
            *group_keys,
            "writes",
            coalesce("changed_rows", lit(1)).cast("bigint").alias("changed_rows"),
            "null_stamps",
            "latest_stamp",
        )

    def aggregate_metrics(metrics_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("writes", "changed_rows", "null_stamps")
        )
        return metrics_df.groupBy(*group_keys).agg(
            *sums, F.max("latest_stamp").alias("latest_stamp")
        )

    def update_report(batch: MicroBatch) -> None:
        ledger_state = ledger.state_or_empty(batch.rows.schema)
        seen_df = scan_candidate_rows(ledger_state, batch.rows.select(*row_keys))
        with Scratch(report.spark) as scratch:
            new_df = scratch.keep(
                batch.rows.distinct().join(seen_df, "change_id", "left_anti")
            )
            delta_df = compute_metrics(new_df, seen_df)
            report_state = report.state_or_empty(delta_df.schema)
            if not batch.is_applied_to(report_state):
                files = find_files_with_keys(
                    report_state, new_df.select(*group_keys).distinct()
                )
                report_state.rewrite(
                    files,
                    aggregate_metrics(report_state.read(files).unionByName(delta_df)),
                    batch.progress,
                )
            ledger_state.append(new_df)
        compact(report, group_keys)
        compact(ledger, group_keys)

    hour = hour_start(col("committed_at")).alias("hour_start")
    changes_df = change_feed.select("change_id", hour, group_by, *spec.keys, spec.stamp)
    return for_each_batch(changes_df, update_report, options)
