"""Roll back syncs using the data files they replaced. The source is never read."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from itertools import islice

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tablesync.errors import TableSyncError
from tablesync.jobs.arranging import REARRANGED_METADATA
from tablesync.jobs.control import ControlTable, new_epoch_metadata
from tablesync.jobs.receipts import UNLOGGED_MERGES_KEY, MergeReceipt
from tablesync.operators.capture import has_status
from tablesync.schemas import ROLLED_BACK, SUCCESS
from tablesync.sources.publishing import Write
from tablesync.sources.table import (
    IDENTITY,
    Table,
    TableState,
    compute_net_file_changes,
)
from tablesync.spec import TableSpec

_RESTORES_VERSION_KEY = "restores_version"
_LAST_ROLLBACK_KEY = "last_rollback"


def roll_back(
    replica: Table, control: ControlTable, spec: TableSpec, sync_run_id: int
) -> None:
    """Restore the replica and its watermark to before a successful sync, undoing later syncs too.

    Their control rows are marked ``ROLLED_BACK``, so the next sync reprocesses their changes. The
    watermark is reset before the replica is rewritten, so a crash in between skips no changes, and
    a retry either completes the rollback or is a no-op.

    Raises without changing anything if the run is not a successful sync of this table, another
    type of job has since written to the replica, or the replaced files no longer exist.
    """
    state = replica.state()
    control_state = control.table.state()
    in_rollback_range = (col("table_name") == spec.name) & (
        col("sync_run_id") >= sync_run_id
    )
    runs_df = control_state.read().where(
        in_rollback_range & has_status(SUCCESS, ROLLED_BACK)
    )
    target_run = runs_df.where(col("sync_run_id") == sync_run_id).first()
    if target_run is None or target_run.watermark_from is None:
        raise TableSyncError(
            f"Attempt {sync_run_id} is not a successful sync of {spec.name}"
        )
    control_id = control_state.notes[IDENTITY]
    last_control_id, rolled_back_through = state.notes.get(
        _LAST_ROLLBACK_KEY, (None, None)
    )
    if (
        target_run.sync_status == ROLLED_BACK
        and last_control_id == control_id
        and rolled_back_through >= sync_run_id
    ):
        return

    total_processed = zeroifnull(
        F.sum(when(has_status(SUCCESS), col("rows_processed")))
    )
    last_run_id, logged_rows = runs_df.agg(
        F.max("sync_run_id"), total_processed
    ).first()
    version, merged_rows = _find_rollback_point(
        state, control_id, sync_run_id, target_run.watermark_from
    )
    removed_files, added_files = compute_net_file_changes(
        list(islice(state.writes(), state.version - version))
    )
    if merged_rows < logged_rows or state.existing(removed_files) != removed_files:
        raise TableSyncError(
            f"{replica.path} no longer has its rows from before {sync_run_id}"
        )

    def mark_rolled_back(current_state: TableState) -> None:
        should_mark = in_rollback_range & has_status(SUCCESS)
        if files := current_state.files_of(current_state.located().where(should_mark)):
            status = when(should_mark, ROLLED_BACK).otherwise(col("sync_status"))
            updated_df = current_state.read(files).withColumn("sync_status", status)
            current_state.rewrite(files, updated_df, new_epoch_metadata(current_state))

    control.update(mark_rolled_back)
    notes = {UNLOGGED_MERGES_KEY: [], _LAST_ROLLBACK_KEY: [control_id, last_run_id]}
    if target_commit := replica.log.read(version):
        state = replace(state, schema=TableState.after(replica, target_commit).schema)
    state.rewrite(
        added_files, state.read(removed_files), notes, {_RESTORES_VERSION_KEY: version}
    )


def _find_rollback_point(
    state: TableState, control_id: str, run_id: int, watermark: datetime
) -> tuple[int, int]:
    """Return the version before the first merge to undo and the number of rows merged since."""
    version = state.version
    merged_rows = 0
    has_conflicting_commit = False
    for commit in _iter_active_commits(state):
        receipt = MergeReceipt.from_label(commit.label)
        if receipt is None:
            has_conflicting_commit |= commit.label != REARRANGED_METADATA
            continue
        # Also undo an earlier attempt's merge if the target run reused it.
        should_undo = receipt.sync_run_id >= run_id or receipt.watermark_to > watermark
        if receipt.era[0] != control_id or not should_undo:
            break
        if has_conflicting_commit:
            raise TableSyncError(
                f"Another job has written {state.table.path} since sync {run_id}"
            )
        version = commit.version - 1
        merged_rows = merged_rows + receipt.result.rows_processed
    return version, merged_rows


def _iter_active_commits(state: TableState) -> Iterator[Write]:
    """Yield the commits that have not been rolled back, newest first."""
    restored_version = state.version
    for commit in state.writes():
        if commit.version <= restored_version:
            restored_version = commit.label.get(_RESTORES_VERSION_KEY, restored_version)
            if _RESTORES_VERSION_KEY not in commit.label:
                yield commit
