"""Load the keyed source table, initially from the legacy table and then from insert requests."""

from pyspark.sql import DataFrame

from tablesync.errors import ConstraintViolation, TableSyncError
from tablesync.jobs.arranging import import_parquet
from tablesync.jobs.control import ControlTable, SyncRun, init_control
from tablesync.jobs.editing import append_missing_rows, scan_candidate_rows
from tablesync.jobs.sync import TablePair, sync_once
from tablesync.operators.constraints import validate_rows
from tablesync.operators.requests import parse_requests, rejected_requests
from tablesync.sources.layout import cluster_by_keys
from tablesync.sources.scratch import Scratch
from tablesync.sources.typed import conform_to_schema
from tablesync.sources.table import Table
from tablesync.spec import TableSpec


def load_keyed(
    df: DataFrame,
    target: Table,
    rejects: Table,
    spec: TableSpec,
    strict: bool = False,
) -> None:
    """Overwrite ``target`` with the valid rows of ``df``.

    Invalid rows are written to ``rejects`` with a rejection reason. With ``strict``, any invalid
    row aborts the load and leaves ``target`` unchanged.
    """
    with Scratch(target.spark) as scratch:
        validation = validate_rows(df, spec, scratch)
        rejects_state = rejects.overwrite(validation.rejected)
        if strict and (rejected_count := rejects_state.read().count()):
            raise ConstraintViolation(
                f"{spec.name} refuses {rejected_count} rows; see {rejects.path}"
            )
        state = target.state_or_empty(df.schema)
        output_df = (
            cluster_by_keys(validation.accepted, spec.keys)
            if state.folders
            else validation.accepted
        )
        state.replace_all(output_df)


def bootstrap(
    legacy_path: str,
    source: Table,
    replica: Table,
    rejects: Table,
    spec: TableSpec,
    strict: bool = False,
) -> None:
    """Import the legacy table unchanged as the replica, then load a new source table from it."""
    if source.exists():
        raise TableSyncError(f"There is a source at {source.path} already")
    if not replica.exists():
        import_parquet(replica, legacy_path, spec.keys)
    load_keyed(conform_to_schema(replica.read(), spec), source, rejects, spec, strict)


def install(
    legacy_path: str,
    source: Table,
    replica: Table,
    rejects: Table,
    control: ControlTable,
    spec: TableSpec,
    strict: bool = False,
) -> SyncRun:
    """Bootstrap the source and replica, create the control table and run the initial sync.

    Steps completed by an earlier call are skipped. No watermark is seeded, so the initial sync
    counts the loaded rows as updates.
    """
    if not source.exists():
        bootstrap(legacy_path, source, replica, rejects, spec, strict)
    init_control(control.table)
    return sync_once(TablePair(spec, source, replica), control)


def load_requests(
    requests_df: DataFrame, source: Table, rejects: Table, spec: TableSpec
) -> DataFrame:
    """Append the first valid request for each new key to the source and return the appended rows.

    All other requests are written to ``rejects`` with a rejection reason. Existing rows are never
    updated. A concurrent write to the source fails the load to avoid duplicate keys.
    """
    state = source.state()
    with Scratch(source.spark) as scratch:
        parsed_df = scratch.keep(parse_requests(requests_df, spec))
        existing_df = scan_candidate_rows(
            state, parsed_df.where("reason IS NULL").select(*spec.keys)
        )
        rejected_df = scratch.keep(rejected_requests(parsed_df, existing_df, spec))
        append_missing_rows(rejects, rejected_df, ["request_id"])
        accepted_df = parsed_df.join(rejected_df, "request_id", "left_anti").select(
            *spec.columns
        )
        new_state = state.append(accepted_df.to(state.schema))
    return new_state.read(new_state.added)
