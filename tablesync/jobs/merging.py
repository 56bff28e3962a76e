"""Atomically merge a change set into a replica table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from tablesync.errors import ConstraintViolation
from tablesync.jobs.editing import scan_candidates_with_location
from tablesync.operators.constraints import has_non_null_key
from tablesync.operators.merge import OVERWRITTEN, match_changes, merge_upsert
from tablesync.operators.skew import fits_broadcast, salted_anti_join
from tablesync.schemas import METADATA_FIELDS
from tablesync.sources.layout import cluster_by_keys
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import FILE, TableState
from tablesync.spec import TableSpec


@dataclass(frozen=True)
class MergeResult:
    """Keys inserted, keys updated, rows written (including duplicates) and the latest timestamp."""

    rows_inserted: int = 0
    rows_updated: int = 0
    rows_processed: int = 0
    latest_stamp: datetime | None = None

    def __add__(self, other: MergeResult) -> MergeResult:
        return MergeResult(
            self.rows_inserted + other.rows_inserted,
            self.rows_updated + other.rows_updated,
            self.rows_processed + other.rows_processed,
            max(filter(None, (self.latest_stamp, other.latest_stamp)), default=None),
        )


@dataclass(frozen=True)
class ColumnUpdate:
    """Replica columns that ``apply`` recomputes during a merge, even for unchanged rows."""

    columns: Sequence[StructField]
    apply: Callable[[DataFrame], DataFrame]

    def outdated_files(self, state: TableState) -> set[str]:
        values = struct(*(column.name for column in self.columns))
        updated_df = self.apply(state.located().withColumn("_stored", values))
        return state.files_of(updated_df.where(~values.eqNullSafe(col("_stored"))))


def add_metadata_columns(df: DataFrame, replica_schema: StructType) -> DataFrame:
    """Add the replica's metadata columns that are missing from ``df``, using their defaults."""
    missing_fields = (
        f
        for f in METADATA_FIELDS
        if f.name in replica_schema.names and f.name not in df.columns
    )
    return df.withColumns(
        {field.name: lit(field.default).cast(field.type) for field in missing_fields}
    )


def merge_into(
    replica_state: TableState,
    changes_df: DataFrame,
    spec: TableSpec,
    sequence_by: Sequence[str] = (),
    amendments: Sequence[ColumnUpdate] = (),
    sign: Callable[[MergeResult], tuple[Mapping, Mapping]] = lambda _: ({}, {}),
) -> MergeResult:
    """Upsert ``changes_df``, rewriting only the files that contain updated rows.

    The changes are materialized first, so validation, metrics, the watermark and the merge all see
    the same rows even if the source changes. A no-op merge commits nothing.
    ``sign`` returns the metadata (notes and label) to commit with the rows.
    """
    state = replica_state.widened(
        column for update in amendments for column in update.columns
    )
    has_new_columns = state.schema != replica_state.schema
    with Scratch(state.table.spark) as scratch:
        changes_df = scratch.keep(add_metadata_columns(changes_df, state.schema))
        result, files, changes_df = _plan_merge(
            state, changes_df, spec, sequence_by, scratch
        )
        if has_new_columns:
            files = state.all_files()
        else:
            files = files.union(
                *(update.outdated_files(state) for update in amendments)
            )
        if not (result.rows_processed or files or has_new_columns):
            return result

        if can_broadcast := fits_broadcast(changes_df):
            merged_df = merge_upsert(state.read(files), changes_df, spec, sequence_by)
        else:
            merged_df = _merge_in_bulk(
                state.read(files), changes_df, spec, sequence_by, scratch
            )
        for update in amendments:
            merged_df = update.apply(merged_df).select(*state.schema.names)
        if not can_broadcast or (amendments and not fits_broadcast(state.read(files))):
            # Recluster after the shuffle joins, or every later merge would touch all these files.
            merged_df = cluster_by_keys(merged_df, spec.keys)
        state.rewrite(files, merged_df, *sign(result))
    return result


def _merge_in_bulk(
    target_df: DataFrame,
    changes_df: DataFrame,
    spec: TableSpec,
    sequence_by: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Upsert a change set too large to broadcast, joining keys instead of full rows.

    Most changes are inserts or replace exactly one row. These are written as is, and the rows they
    replace are dropped with an anti join. Only the remainder goes through ``merge_upsert``.
    """
    fallback_keys_df = scratch.keep(
        _find_matches(target_df, changes_df, spec, sequence_by)
        .groupBy(*spec.keys)
        .agg(((count("*") == 1) & bool_and(OVERWRITTEN)).alias("regular"))
        .where("NOT regular")
    )
    fast_path_df = changes_df.join(fallback_keys_df, list(spec.keys), "left_anti")
    fallback_df = scratch.keep(
        changes_df.join(fallback_keys_df, list(spec.keys), "left_semi")
    )
    merged_df = merge_upsert(
        salted_anti_join(target_df, fast_path_df.select(*spec.keys)),
        fallback_df,
        spec,
        sequence_by,
    )
    return merged_df.unionByName(fast_path_df, allowMissingColumns=True)


def _find_matches(
    target_df: DataFrame,
    changes_df: DataFrame,
    spec: TableSpec,
    sequence_by: Sequence[str],
) -> DataFrame:
    projected_df = changes_df.select(*spec.keys, *sequence_by)
    return match_changes(target_df, projected_df, spec.keys, sequence_by, "inner")


def _plan_merge(
    state: TableState,
    changes_df: DataFrame,
    spec: TableSpec,
    sequence_by: Sequence[str],
    scratch: Scratch,
) -> tuple[MergeResult, set[str], DataFrame]:
    """Match against the replica's keys; return metrics, files to rewrite and changes to apply."""
    profile = _validate_and_profile(changes_df, spec)
    if not profile.rows:
        return MergeResult(), set(), changes_df

    matches_df = _find_matches(
        scan_candidates_with_location(state, changes_df.select(*spec.keys)),
        changes_df,
        spec,
        sequence_by,
    )
    is_key_group = isnull(FILE)
    overwritten_count = col("overwritten")
    match_stats = (
        matches_df.groupingSets([spec.keys, [FILE]], *spec.keys, FILE)
        .agg(count_if(OVERWRITTEN).alias("overwritten"))
        .agg(
            count_if(is_key_group).alias("known_keys"),
            count_if(is_key_group & (overwritten_count > 0)).alias("updated_keys"),
            zeroifnull(F.sum(when(is_key_group, overwritten_count))).alias(
                "updated_rows"
            ),
            collect_list(when(overwritten_count > 0, col(FILE))).alias("files"),
        )
        .first()
    )
    if match_stats.updated_keys < match_stats.known_keys:
        # Drop stale changes: the merge skips their keys' files, so they would look like inserts.
        key_status_df = matches_df.groupBy(*spec.keys).agg(
            bool_or(OVERWRITTEN).alias("wins")
        )
        stale_keys_df = key_status_df.where("NOT wins").select(*spec.keys)
        changes_df = scratch.keep(
            changes_df.join(stale_keys_df, list(spec.keys), "left_anti")
        )
    rows_inserted = profile.rows - match_stats.known_keys
    rows_processed = rows_inserted + match_stats.updated_rows
    result = MergeResult(
        rows_inserted, match_stats.updated_keys, rows_processed, profile.latest_stamp
    )
    return result, state.names_of(match_stats.files), changes_df


def _validate_and_profile(changes_df: DataFrame, spec: TableSpec) -> Row:
    """Return the change set's row counts and latest timestamp. Raise on null or duplicate keys."""
    profile = changes_df.agg(
        count("*").alias("rows"),
        count_if(has_non_null_key(spec)).alias("keyed"),
        count_distinct(*spec.keys).alias("distinct"),
        F.max(spec.stamp).alias("latest_stamp"),
    ).first()
    if profile.distinct < profile.rows:
        raise ConstraintViolation(
            f"Of the changes to {spec.name}, {profile.rows - profile.keyed} have a null key "
            f"and {profile.keyed - profile.distinct} repeat a key"
        )
    return profile
