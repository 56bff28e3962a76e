"""Incremental sync: replicate changes since the stored watermark and log each attempt."""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import BooleanType, StructField, StructType

from tablesync.functions.wallclock import ntz_literal
from tablesync.jobs.arranging import compact
from tablesync.jobs.control import ControlTable, OpenRun, SyncRun
from tablesync.jobs.merging import ColumnUpdate, MergeResult, merge_into
from tablesync.jobs.receipts import MergeReceipt, unlogged_merges
from tablesync.operators.batching import exact_batch_boundaries
from tablesync.operators.capture import changed_rows
from tablesync.operators.constraints import has_valid_key
from tablesync.operators.merge import KEY_COUNT, count_rows_per_key
from tablesync.operators.skew import lookup
from tablesync.schemas import IS_DELETED
from tablesync.sources.scratch import Scratch
from tablesync.sources.table_set import TableOrPath, scan
from tablesync.sources.time_window import TimeWindow
from tablesync.sources.typed import (
    require_columns,
    conform_to_schema,
    with_discovered_columns,
)
from tablesync.sources.table import Table, TableState
from tablesync.spec import TableSpec


@dataclass(frozen=True)
class TablePair:
    """A replica and its source, which is a stored table or a callable returning the current rows.

    ``lookback`` re-reads that interval before the watermark to catch changes missed due to clock
    skew, timestamp ties or long transactions. ``settle`` defers changes until their timestamp is
    that old, so a writer with a fast clock cannot advance the watermark past other writes.
    ``mark_deletes`` compares all keys and maintains the replica's ``is_deleted`` soft-delete flag.
    ``add_columns`` enables schema evolution, adding new source columns to the replica; otherwise
    only existing replica columns are copied.
    """

    spec: TableSpec
    source: TableOrPath | Callable[[], DataFrame]
    replica: Table
    lookback: timedelta = timedelta(0)
    settle: timedelta | None = None
    mark_deletes: bool = False
    add_columns: bool = False

    def __post_init__(self) -> None:
        if self.spec.stamp is None:
            raise ValueError(f"{self.spec.name} declares no stamp to find changes by")
        if self.lookback < timedelta(0):
            raise ValueError("A negative look-back would skip changes")

    def read_source(self, window: TimeWindow | None = None) -> DataFrame:
        """Read the current source data. Rows outside the window may be skipped."""
        if callable(self.source):
            return self.source()
        return scan(self.replica.spark, self.source, window)


def sync_once(
    pair: TablePair,
    control: ControlTable,
    until: datetime = datetime.max,
    raise_on_error: bool = False,
) -> SyncRun:
    """Run one audited sync of the changes with timestamps up to ``until``.

    The replica is committed with a merge receipt before the watermark advances, so a retry after
    any crash, or a concurrent run, merges only the changes still missing from the replica.
    """

    def copy_changes(attempt: OpenRun) -> MergeResult:
        replica = pair.replica.state()
        control.confirm(attempt)
        receipts = unlogged_merges(replica, attempt)
        start = receipts[-1].watermark_to if receipts else attempt.run.watermark_from
        end = (
            until if pair.settle is None else min(until, control.clock() - pair.settle)
        )
        window = TimeWindow(
            pair.spec.stamp, start if receipts else start - pair.lookback, end
        )

        def build_commit_metadata(result: MergeResult) -> tuple[dict, dict]:
            return MergeReceipt(
                attempt.era, attempt.run.sync_run_id, start, result
            ).signature(receipts)

        return sum(
            (receipt.result for receipt in receipts),
            _merge(pair, replica, window, build_commit_metadata),
        )

    return control.audited(pair.spec.name, copy_changes, raise_on_error)


def _merge(
    pair: TablePair, replica: TableState, window: TimeWindow, sign: Callable
) -> MergeResult:
    """Merge the changes in ``window``. Only keys and new columns are read outside the window."""
    recent_df = pair.read_source(window)
    sync_spec = _resolve_sync_spec(pair, recent_df.schema, replica.schema)
    source_df = conform_to_schema(recent_df, sync_spec)
    if not pair.add_columns:
        require_columns(source_df.schema, replica.schema)
    changes_df = changed_rows(source_df, pair.spec, ntz_literal(window.first))
    changes_df = changes_df.where(col(window.column) <= ntz_literal(window.last))

    new_columns = [
        name for name in sync_spec.columns if name not in replica.schema.names
    ]
    if (new_columns or pair.mark_deletes) and not callable(pair.source):
        source_df = conform_to_schema(pair.read_source(), sync_spec)
    with Scratch(source_df.sparkSession) as scratch:
        column_updates = (
            [_build_backfill(source_df, pair.spec, new_columns)] if new_columns else []
        )
        if pair.mark_deletes:
            column_updates.append(
                _build_soft_delete(source_df, replica, pair.spec, scratch)
            )
        return merge_into(
            replica, changes_df, pair.spec, amendments=column_updates, sign=sign
        )


def _resolve_sync_spec(
    pair: TablePair, source: StructType, replica: StructType
) -> TableSpec:
    """Extend the spec with source columns that are already in the replica or will be added."""
    if pair.add_columns:
        replica_columns = with_discovered_columns(pair.spec, replica).columns
        require_columns(
            StructType([c for c in replica if c.name in replica_columns]), source
        )
        return with_discovered_columns(pair.spec, source)
    shared_fields = [
        column for column in source if column.name.lower() in replica.names
    ]
    return with_discovered_columns(pair.spec, StructType(shared_fields))


def _build_backfill(
    source: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> ColumnUpdate:
    """Build a backfill of new columns, since adding a column does not update row timestamps."""
    backfill_df = source.select(*spec.keys, *columns).dropDuplicates(list(spec.keys))
    return ColumnUpdate(
        [source.schema[name] for name in columns],
        lambda df: lookup(df.drop(*columns), backfill_df, spec.keys),
    )


def _build_soft_delete(
    source: DataFrame, replica: TableState, spec: TableSpec, scratch: Scratch
) -> ColumnUpdate:
    """Build an update that soft-deletes replica rows whose key is missing from the source.

    Keys are compared once, and rows are then flagged by looking up the small set of deleted keys.
    Rows with invalid keys were never in the source, so they do not count as deleted.
    """
    replica_keys_df = count_rows_per_key(
        replica.read().where(has_valid_key(spec)), spec.keys
    )
    deleted_keys_df = scratch.keep(
        replica_keys_df.join(source, list(spec.keys), "left_anti")
    )
    return ColumnUpdate(
        [StructField(IS_DELETED, BooleanType())],
        lambda df: lookup(df, deleted_keys_df, spec.keys).withColumn(
            IS_DELETED, isnotnull(KEY_COUNT)
        ),
    )


def sync_many(
    pairs: Sequence[TablePair], control: ControlTable, max_workers: int = 4
) -> list[SyncRun]:
    """Sync pairs concurrently with a shared control table. A failure does not stop the others."""
    inherit_spark_properties = inheritable_thread_target(control.table.spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inherit_spark_properties(sync_once), pair, control)
            for pair in pairs
        ]
    return [future.result() for future in futures]


def sync_in_batches(
    pair: TablePair, control: ControlTable, batches: int, raise_on_error: bool = False
) -> dict[int, SyncRun]:
    """Sync the backlog in watermark ranges of similar size and return the runs by batch number.

    Each batch is a separate sync that advances the watermark. The job stops at the first failure,
    and the next call splits only the remaining backlog.
    """
    watermark = control.watermark(pair.spec.name)
    source_df = conform_to_schema(
        pair.read_source(TimeWindow(pair.spec.stamp, watermark)), pair.spec
    )
    backlog_df = changed_rows(source_df, pair.spec, ntz_literal(watermark))
    runs = {}
    for batch_number, until in sorted(
        exact_batch_boundaries(backlog_df, pair.spec, batches).collect()
    ):
        runs[batch_number] = sync_once(pair, control, until, raise_on_error)
        if not runs[batch_number].succeeded:
            break
        pair = replace(pair, lookback=timedelta(0))
    return runs


def sync_on_schedule(
    pair: TablePair,
    control: ControlTable,
    ticks: Iterable[object],
    is_suspended: Callable[[], bool] = lambda: False,
) -> Iterator[SyncRun]:
    """Sync on every tick and yield each run. While suspended, nothing is run or logged.

    No state is kept in memory between runs, so the task resumes from the stored watermark alone.
    """
    for _ in ticks:
        if not is_suspended():
            run = sync_once(pair, control)
            compact(pair.replica, pair.spec.keys)
            compact(control.table, ["sync_run_id"])
            yield run


def every(interval: Callable[[], timedelta]) -> Iterator[None]:
    """Yield a tick immediately and then once per interval, stopping when the interval is zero.

    ``interval`` is re-evaluated after each tick. Ticks missed during a long sync are skipped.
    """
    last_tick = time.monotonic()
    yield
    while period := interval().total_seconds():
        time.sleep(period - (time.monotonic() - last_tick) % period)
        last_tick = time.monotonic()
        yield
