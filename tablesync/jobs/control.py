"""The control table: the audit trail of all sync runs and the only state a sync persists."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Collection, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cache
from itertools import count, islice
from threading import Lock
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tablesync.errors import TableSyncError, WriteConflict
from tablesync.functions.messages import FAILURE_MESSAGE, SUCCESS_MESSAGE, message_text
from tablesync.functions.wallclock import ntz_literal, utc_now
from tablesync.jobs.arranging import REARRANGED_METADATA
from tablesync.jobs.merging import MergeResult
from tablesync.operators.capture import next_run
from tablesync.schemas import FAILED, RUNNING, SUCCESS, SYNC_CONTROL
from tablesync.sources.table import (
    IDENTITY,
    Table,
    TableState,
    is_concurrent_write_error,
)
from tablesync.sources.typed import create_single_row

T = TypeVar("T")

# Control table metadata keys.
_LAST_ID = "last_run_id"
_SETBACKS = "setbacks"

_FIRST_PAUSE_SEC, _LONGEST_PAUSE_SEC = 0.05, 5.0


@dataclass(frozen=True, kw_only=True)
class SyncRun:
    """One row of the control table."""

    sync_run_id: int
    table_name: str
    sync_start_timestamp: datetime
    sync_end_timestamp: datetime | None = None
    watermark_from: datetime
    watermark_to: datetime | None = None
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_processed: int = 0
    sync_status: str = RUNNING
    error_message: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.sync_status == SUCCESS

    @property
    def message(self) -> str:
        """The result message of a finished run."""
        return message_text(
            SUCCESS_MESSAGE if self.succeeded else FAILURE_MESSAGE, asdict(self)
        )


@dataclass(frozen=True)
class OpenRun:
    """An active run: its control row, that row's file, and the version its watermark was read at.

    ``era`` is an epoch that changes whenever watermarks may have been rolled back; see
    ``new_epoch_metadata``.
    """

    run: SyncRun
    files: Collection[str]
    version: int
    era: list


def init_control(
    table: Table, replace: bool = False, clock: Callable[[], datetime] = utc_now
) -> ControlTable:
    """Create an empty control table if it does not exist.

    With ``replace``, an existing table is truncated. This resets all watermarks, so the next sync
    of each table is a full load.
    """
    if not table.exists():
        table.create_empty(SYNC_CONTROL.ddl)
    elif replace:
        table.state().truncate()
    return ControlTable(table, clock)


@dataclass(frozen=True)
class ControlTable:
    """Opens and closes sync runs. The table is safe to share across threads and applications.

    Each run needs one scan to read its watermark. Its row is written to a separate small file
    without a Spark job. On a conflict, a writer reads the winning commit and retries indefinitely.

    If ``feed_path`` is set, every open and close event is also written to its own subdirectory
    there. Monitoring streams can read ``<feed_path>/*`` as a journal or as control rows.
    """

    table: Table
    clock: Callable[[], datetime] = utc_now
    feed_path: str | None = None

    def read(self) -> DataFrame:
        return self.table.read()

    def update(self, operation: Callable[[TableState], T]) -> T:
        """Call ``operation`` on the latest snapshot, retrying on concurrent write conflicts."""
        for _ in _retry_with_backoff():
            snapshot = self.table.state()
            try:
                return operation(snapshot)
            except Exception as error:
                if (
                    not is_concurrent_write_error(error)
                    or self.table.version() == snapshot.version
                ):
                    raise

    def watermark(self, table_name: str) -> datetime:
        return self._look(table_name)[2]

    def audited(
        self,
        table_name: str,
        operation: Callable[[OpenRun], MergeResult],
        raise_on_error: bool = False,
    ) -> SyncRun:
        """Execute ``operation`` and record it as one sync run.

        Errors are recorded as a failed run, which is returned unless ``raise_on_error`` is set, in
        which case the error is re-raised.
        """
        active_run = self.open_run(table_name)
        self._announce(active_run.run)
        try:
            run = self.close_run_success(active_run, operation(active_run))
        except Exception as error:
            run = self.close_run_failure(active_run, str(error) or type(error).__name__)
            if raise_on_error:
                self._announce(run)
                raise
        self._announce(run)
        return run

    def open_run(self, table_name: str) -> OpenRun:
        """Record a new active run. Its id is unique, as it is allocated and written atomically."""
        while True:
            version, run_id, watermark = self._look(table_name)
            with _turns(self.table.path):
                for snapshot in self._undisturbed(version, table_name):
                    run = SyncRun(
                        sync_run_id=max(
                            run_id, snapshot.notes.get(_LAST_ID, run_id - 1) + 1
                        ),
                        table_name=table_name,
                        sync_start_timestamp=self.clock(),
                        watermark_from=watermark,
                    )
                    with suppress(WriteConflict):
                        committed = _write_row(
                            snapshot, (), run, {_LAST_ID: run.sync_run_id}
                        )
                        epoch = [
                            snapshot.notes[IDENTITY],
                            snapshot.notes.get(_SETBACKS, 0),
                        ]
                        return OpenRun(run, committed.added, version, epoch)

    def confirm(self, active_run: OpenRun) -> OpenRun:
        """Return the run with a refreshed version, or raise if another sync moved its watermark."""
        for snapshot in self._undisturbed(
            active_run.version, active_run.run.table_name
        ):
            return replace(active_run, version=snapshot.version)
        version, _, watermark = self._look(active_run.run.table_name)
        if watermark != active_run.run.watermark_from:
            raise TableSyncError(f"Another sync has moved the watermark to {watermark}")
        return replace(active_run, version=version)

    def close_run_success(self, active_run: OpenRun, result: MergeResult) -> SyncRun:
        """Record the row counts and the new watermark. Nothing else advances a watermark.

        If concurrent runs start from the same watermark, only the first to finish may succeed. This
        raises for the others, to avoid double-counting their changes.
        """
        previous_watermark = active_run.run.watermark_from
        return self._close(
            active_run,
            sync_status=SUCCESS,
            watermark_to=max(
                previous_watermark, result.latest_stamp or previous_watermark
            ),
            rows_inserted=result.rows_inserted,
            rows_updated=result.rows_updated,
            rows_processed=result.rows_processed,
        )

    def close_run_failure(self, active_run: OpenRun, error_message: str) -> SyncRun:
        """Record the error. The watermark is unchanged, so the next run retries these changes."""
        return self._close(active_run, sync_status=FAILED, error_message=error_message)

    def _close(self, active_run: OpenRun, **updates: object) -> SyncRun:
        end_time = max(self.clock(), active_run.run.sync_start_timestamp)
        run = replace(active_run.run, sync_end_timestamp=end_time, **updates)
        while True:
            if run.succeeded:
                active_run = self.confirm(active_run)
            version = active_run.version if run.succeeded else self.table.version()
            with _turns(self.table.path):
                for snapshot in self._undisturbed(version, run.table_name):
                    with suppress(WriteConflict):
                        if snapshot.existing(active_run.files):
                            _write_row(snapshot, active_run.files, run)
                        else:
                            _replace_compacted_row(snapshot, run)
                        return run

    def _look(self, table_name: str) -> tuple[int, int, datetime]:
        """Scan closed runs and return the version read, next run id and the table's watermark."""
        return self.update(
            lambda snapshot: (
                snapshot.version,
                *next_run(snapshot.read(short_lived=False), table_name).first(),
            )
        )

    def _undisturbed(self, version: int, table_name: str) -> Iterator[TableState]:
        """Yield the latest snapshot on each retry while a scan of ``version`` remains valid."""
        success_label = _build_file_label(table_name, SUCCESS)
        for _ in _retry_with_backoff():
            snapshot = self.table.state()
            labels = [
                commit.label
                for commit in islice(snapshot.writes(), snapshot.version - version)
            ]
            is_known = [
                label == REARRANGED_METADATA or "sync_status" in label
                for label in labels
            ]
            if sum(is_known) < snapshot.version - version or success_label in labels:
                return
            version = snapshot.version
            yield snapshot

    def _announce(self, run: SyncRun) -> None:
        if self.feed_path:
            # A run's close event gets a higher entry id than its open event.
            journal_columns = {
                "entry_id": 2 * col("sync_run_id") + int(run.sync_status != RUNNING),
                "written_at": coalesce("sync_end_timestamp", "sync_start_timestamp"),
            }
            run_df = create_single_row(self.table.spark, asdict(run), SYNC_CONTROL)
            run_df.withColumns(journal_columns).write.parquet(
                f"{self.feed_path}/{uuid4().hex}"
            )


def new_epoch_metadata(control: TableState) -> dict[str, int]:
    """Return metadata that starts a new epoch, for commits that may roll back watermarks.

    The new epoch ensures that the affected watermark ranges are merged again.
    """
    return {_SETBACKS: control.notes.get(_SETBACKS, 0) + 1}


@cache
def _turns(path: str) -> Lock:
    """Return the per-table lock that serializes an application's threads to avoid conflicts."""
    return Lock()


def _retry_with_backoff() -> Iterator[None]:
    """Yield once per attempt, indefinitely, with capped quadratic backoff and jitter."""
    for attempt in count():
        yield
        time.sleep(
            random.random()
            * min(_FIRST_PAUSE_SEC * (attempt + 1) ** 2, _LONGEST_PAUSE_SEC)
        )


def _build_file_label(table_name: str, status: str) -> dict[str, str]:
    return {"table_name": table_name, "sync_status": status}


def _write_row(
    snapshot: TableState,
    replaced_files: Collection[str],
    run: SyncRun,
    notes: dict | None = None,
) -> TableState:
    label = _build_file_label(run.table_name, run.sync_status)
    is_running = run.sync_status == RUNNING
    return snapshot.rewrite(
        replaced_files, [asdict(run)], notes, label, short_lived=is_running
    )


def _replace_compacted_row(snapshot: TableState, run: SyncRun) -> None:
    """Close a run whose row a maintenance job has since compacted into a shared file."""
    matches_run = (col("sync_run_id") == run.sync_run_id) & (
        col("table_name") == run.table_name
    )
    matches_run &= col("sync_start_timestamp").eqNullSafe(
        ntz_literal(run.sync_start_timestamp)
    )
    files = snapshot.files_of(snapshot.located(short_lived=False).where(matches_run))
    if not files:
        raise TableSyncError(
            f"Attempt {run.sync_run_id} is gone from the control table"
        )
    run_df = create_single_row(snapshot.table.spark, asdict(run), SYNC_CONTROL)
    snapshot.rewrite(
        files, snapshot.read(files).where(~matches_run).unionByName(run_df)
    )
