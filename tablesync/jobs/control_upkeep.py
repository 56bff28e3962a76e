"""Control table maintenance. Each job is idempotent and safe to run concurrently with syncs."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tablesync.jobs.control import ControlTable, new_epoch_metadata
from tablesync.jobs.editing import append_missing_rows, find_files_with_keys
from tablesync.operators import control_rows
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import FILE, Table, TableState


def apply_control_journal(control: ControlTable, journal_df: DataFrame) -> None:
    """Apply a journal of run open and close events to the control table in one batch."""
    with Scratch(control.table.spark) as scratch:
        changes_df = scratch.keep(control_rows.aggregate_journal(journal_df))

        def apply_changes(snapshot: TableState) -> None:
            files = find_files_with_keys(snapshot, changes_df.select("sync_run_id"))
            updated_df = control_rows.apply_journal(snapshot.read(files), changes_df)
            snapshot.rewrite(files, updated_df, new_epoch_metadata(snapshot))

        control.update(apply_changes)


def close_abandoned_runs(
    control: ControlTable, timeout: timedelta = timedelta(hours=1)
) -> None:
    """Mark runs still open after ``timeout`` as failed, so crashed runs do not appear active."""
    now = control.clock()

    def mark_failed(snapshot: TableState) -> None:
        if files := snapshot.files_of(
            snapshot.located().where(control_rows.is_abandoned(now, timeout))
        ):
            updated_df = control_rows.close_abandoned(
                snapshot.read(files), now, timeout
            )
            snapshot.rewrite(files, updated_df, self_contained=True)

    control.update(mark_failed)


def archive_old_runs(
    control: ControlTable, archive: Table, retention: timedelta = timedelta(days=14)
) -> None:
    """Archive finished runs older than ``retention``, preserving watermarks and the id sequence.

    The archive is written first and skips existing rows, so a crash between the writes loses no
    data. Rows are matched on all columns because ids restart when the control table is replaced.
    """
    cutoff = control.clock() - retention

    def archive_expired(snapshot: TableState) -> None:
        with Scratch(control.table.spark) as scratch:
            closed_df = snapshot.located(short_lived=False)
            expired_df = scratch.keep(control_rows.find_expired_runs(closed_df, cutoff))
            if files := snapshot.files_of(expired_df):
                append_missing_rows(
                    archive, expired_df.drop(FILE), snapshot.schema.names
                )
                remaining_df = snapshot.read(files).join(
                    expired_df, "sync_run_id", "left_anti"
                )
                snapshot.rewrite(files, remaining_df, self_contained=True)

    control.update(archive_expired)
