"""Key-based table updates that read and rewrite as few files as possible."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablesync.operators.skew import fits_broadcast, join_null_safe
from tablesync.sources.key_ranges import scan_key_ranges
from tablesync.sources.table import FILE, Table, TableState


def _is_small_table(state: TableState) -> bool:
    """Return whether processing the whole table is cheaper than running a job to prune files."""
    return not state.folders and fits_broadcast(state.read())


def scan_candidates_with_location(state: TableState, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows in ``state.located()`` that match the given keys."""
    return (
        state.located() if _is_small_table(state) else scan_key_ranges(state, keys_df)
    )


def scan_candidate_rows(state: TableState, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching the keys, pruned where possible without a shuffle."""
    if _is_small_table(state):
        return state.read()
    df = scan_key_ranges(state, keys_df).drop(FILE)
    return (
        join_null_safe(df, keys_df, keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def find_files_with_keys(state: TableState, keys_df: DataFrame) -> set[str]:
    """Return a set of files covering every row that matches the keys, using null-safe equality."""
    if _is_small_table(state):
        return state.all_files()
    return state.files_of(
        join_null_safe(
            scan_key_ranges(state, keys_df), keys_df, keys_df.columns, "left_semi"
        )
    )


def replace_keys(
    state: TableState,
    keys_df: DataFrame,
    new_df: DataFrame,
    notes: Mapping | None = None,
) -> None:
    """Atomically delete rows matching the distinct keys in ``keys_df`` and insert ``new_df``."""
    files = find_files_with_keys(state, keys_df)
    unmatched_df = join_null_safe(
        state.read(files), keys_df, keys_df.columns, "left_anti"
    )
    state.rewrite(
        files, unmatched_df.unionByName(new_df, allowMissingColumns=True), notes
    )


def append_missing_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Idempotently append the rows whose ``keys`` values are not already in the table."""
    state = table.state_or_empty(df.schema)
    existing_keys_df = scan_candidate_rows(state, df.select(keys[0])).select(*keys)
    state.append(join_null_safe(df, existing_keys_df, keys, "left_anti"))
