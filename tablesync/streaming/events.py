"""Syncing a replica from a CDC feed of inserts, updates and deletes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tablesync.jobs.arranging import compact
from tablesync.jobs.control import ControlTable, OpenRun
from tablesync.jobs.editing import (
    find_files_with_keys,
    replace_keys,
    scan_candidate_rows,
)
from tablesync.jobs.merging import MergeResult, add_metadata_columns
from tablesync.operators.merge import KEY_COUNT, count_rows_per_key, merge_upsert
from tablesync.operators.skew import fits_broadcast, lookup, salted_anti_join
from tablesync.schemas import DELETE, INSERT, UPDATE
from tablesync.sources.layout import cluster_by_keys
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import Table, TableState
from tablesync.sources.typed import require_columns
from tablesync.spec import TableSpec
from tablesync.streaming.sinks import MicroBatch, StreamOptions, for_each_batch


def sync_events(
    events_df: DataFrame,
    replica: Table,
    ledger: Table,
    control: ControlTable,
    spec: TableSpec,
    options: StreamOptions,
) -> StreamingQuery:
    """Apply each micro-batch of CDC events to the replica as one audited attempt.

    The result matches applying all events in ``event_id`` order: an insert or update is an upsert
    to every row with its key, a delete removes them all, and other operations are ignored.
    ``ledger`` stores each key's latest event ID, so a late upsert never restores a deleted row. It
    is written after the replica, which records the batch as applied, so a restart between the two
    writes is idempotent. Deleted rows count as processed.
    """

    def process_batch(batch: MicroBatch) -> None:
        def merge_batch(_: OpenRun) -> MergeResult:
            replica_state = replica.state()
            result = MergeResult()
            ledger_state = ledger.state_or_empty(
                batch.rows.select(*spec.keys, "event_id").schema
            )
            with Scratch(replica.spark) as scratch:
                changes_df = scratch.keep(
                    _get_effective_changes(batch.rows, ledger_state, spec)
                )
                if not batch.is_applied_to(replica_state):
                    result = _apply_changes(replica_state, changes_df, spec, batch)
                latest_df = changes_df.where("is_latest").select(*spec.keys, "event_id")
                replace_keys(ledger_state, latest_df.select(*spec.keys), latest_df)
            return result

        control.audited(spec.name, merge_batch, raise_on_error=True)
        for table in (replica, ledger):
            compact(table, spec.keys)
        compact(control.table, ["sync_run_id"])

    dml_events_df = events_df.where(col("operation").isin(INSERT, UPDATE, DELETE))
    return for_each_batch(dml_events_df, process_batch, options)


def _get_effective_changes(
    events_df: DataFrame, ledger_state: TableState, spec: TableSpec
) -> DataFrame:
    """Return each affected key's latest event in the batch, and whether any event was a delete.

    Even a superseded delete affects its key, since it leaves at most one row for that key.
    """
    is_delete = col("operation") == DELETE
    payload = when(~is_delete, struct(*spec.columns))
    ledger_df = scan_candidate_rows(
        ledger_state, events_df.select(*spec.keys)
    ).withColumnRenamed("event_id", "known_id")
    return (
        events_df.groupBy(*spec.keys)
        .agg(
            max_by(payload, "event_id").alias("written"),
            F.max("event_id").alias("event_id"),
            bool_or(is_delete).alias("was_deleted"),
        )
        .join(ledger_df, list(spec.keys), "left")
        .withColumn("is_latest", expr("known_id IS NULL OR event_id > known_id"))
        .where("is_latest OR was_deleted")
    )


def _apply_changes(
    state: TableState, changes_df: DataFrame, spec: TableSpec, batch: MicroBatch
) -> MergeResult:
    upserts_df = changes_df.where("is_latest AND written IS NOT NULL").select(
        "written.*"
    )
    require_columns(upserts_df.schema, state.schema)
    files = find_files_with_keys(state, changes_df.select(*spec.keys))
    existing_df = state.read(files)

    # The upsert that superseded a late delete made all rows for its key identical, so deduplicate.
    late_deletes_df = changes_df.where("NOT is_latest").select(*spec.keys)
    deduplicated_df = lookup(
        existing_df, late_deletes_df, spec.keys, "inner"
    ).distinct()
    remaining_df = salted_anti_join(
        existing_df, changes_df.where("was_deleted").select(*spec.keys)
    )
    merged_df = merge_upsert(
        remaining_df, add_metadata_columns(upserts_df, state.schema), spec
    )
    merged_df = merged_df.unionByName(deduplicated_df)

    key_count = zeroifnull(KEY_COUNT)
    is_upsert = col("is_latest") & isnotnull("written")
    rows_affected = when(is_upsert, greatest(key_count, lit(1))).when(
        col("is_latest"), key_count
    )
    metrics_df = changes_df.join(
        count_rows_per_key(existing_df, spec.keys), list(spec.keys), "left"
    ).agg(
        count_if(is_upsert & (key_count == 0)),
        count_if(is_upsert & (key_count > 0)),
        zeroifnull(F.sum(rows_affected.otherwise(greatest(key_count - 1, lit(0))))),
        F.max(col("written")[spec.stamp]),
    )
    result = MergeResult(*metrics_df.first())
    if result.rows_processed:
        output_df = (
            merged_df
            if fits_broadcast(changes_df)
            else cluster_by_keys(merged_df, spec.keys)
        )
        state.rewrite(files, output_df, batch.progress)
    return result
