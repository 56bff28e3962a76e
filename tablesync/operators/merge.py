"""Upsert a change set into a replica and compute merge metrics.

A change set has one row per key. Replica keys may be null or duplicated any number of times,
so either the replica is reduced to one row per key before a join, or the join is salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablesync.operators.skew import lookup
from tablesync.spec import TableSpec

KEY_COUNT = "_copies"
OVERWRITTEN = "_overwritten"
_CHANGE = "_change"


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(KEY_COUNT))


def match_changes(
    replica: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join replica rows to changes by key and flag the rows to update as ``OVERWRITTEN``."""
    change = col(_CHANGE)
    should_overwrite = change.isNotNull()
    if sequence_by:
        change_sequence = struct(*(change[name].alias(name) for name in sequence_by))
        should_overwrite &= change_sequence > struct(*sequence_by)
    packed = changes.select(*keys, struct(*changes.columns).alias(_CHANGE))
    return lookup(replica, packed, keys, how).withColumn(OVERWRITTEN, should_overwrite)


def merge_upsert(
    replica: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    sequence_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert changes into the replica, updating all rows with a matching key and inserting new keys.

    Updates replace the whole row, even with nulls or an older timestamp; columns missing from the
    changes become null. With ``sequence_by``, a change overwrites only rows that sort before it by
    those columns, nulls first. Rows are never deleted.
    """
    changes = changes.to(replica.schema.toNullable())
    merge_exprs = [
        f"if({OVERWRITTEN}, {_CHANGE}.`{c}`, `{c}`) AS `{c}`" for c in changes.columns
    ]
    joined = match_changes(replica, changes, spec.keys, sequence_by, "left")
    matched_keys = joined.where(isnotnull(_CHANGE)).select(*spec.keys).distinct()
    inserts = changes.join(matched_keys, list(spec.keys), "left_anti")
    return joined.selectExpr(*merge_exprs).unionByName(inserts)


def find_inserts(changes: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Return changes whose key is not in the replica."""
    return _join_replica_key_counts(changes, replica, spec, "left_anti")


def find_updates(changes: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Return changes whose key exists in the replica, whether or not any value differs."""
    return _join_replica_key_counts(changes, replica, spec, "left_semi")


def count_inserts(changes: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    return find_inserts(changes, replica, spec).agg(count("*").alias("rows_inserted"))


def count_updates(changes: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    return find_updates(changes, replica, spec).agg(count("*").alias("rows_updated"))


def with_action(changes: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Mark each change as an ``insert`` or an ``update``."""
    action = when(col(KEY_COUNT).isNull(), "insert").otherwise("update")
    return _join_replica_key_counts(changes, replica, spec).select(
        *changes.columns, action.alias("action")
    )


def compute_merge_metrics(
    changes: DataFrame, replica: DataFrame, spec: TableSpec, watermark: Column
) -> DataFrame:
    """Return one row with the watermarks and row counts that syncing these changes would record.

    ``rows_processed`` counts every overwritten replica row, so with duplicate keys it exceeds
    ``rows_inserted + rows_updated``.
    """
    match_count = col(KEY_COUNT)
    return _join_replica_key_counts(changes, replica, spec).agg(
        watermark.alias("watermark_from"),
        greatest(F.max(spec.stamp), watermark).alias("watermark_to"),
        count_if(match_count.isNull()).alias("rows_inserted"),
        count(match_count).alias("rows_updated"),
        zeroifnull(F.sum(coalesce(match_count, lit(1)))).alias("rows_processed"),
    )


def _join_replica_key_counts(
    changes: DataFrame, replica: DataFrame, spec: TableSpec, how: str = "left"
) -> DataFrame:
    """Join the changes to the replica's row count per key.

    Keys tend to increase over time and changes tend to be recent, so predicate pushdown on the
    minimum changed key skips most of the replica.
    """
    min_key = changes.agg(F.min(spec.keys[0])).scalar()
    pruned_replica = replica.where(col(spec.keys[0]) >= min_key)
    return changes.join(
        count_rows_per_key(pruned_replica, spec.keys), list(spec.keys), how
    )
