"""Recover a lost source table. These jobs never write to the replica or the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablesync.errors import TableSyncError
from tablesync.functions.wallclock import ntz_literal
from tablesync.jobs.loading import load_keyed
from tablesync.operators.capture import get_last_watermark
from tablesync.operators.constraints import has_valid_key
from tablesync.operators.history import get_latest_writes, get_snapshot_as_of
from tablesync.operators.skew import salted_anti_join
from tablesync.schemas import IS_DELETED, change_feed_of
from tablesync.sources.files import Folder
from tablesync.sources.scratch import Scratch
from tablesync.sources.table_set import TableOrPath, scan
from tablesync.sources.time_window import TimeWindow
from tablesync.sources.typed import conform_to_schema, with_discovered_columns
from tablesync.sources.table import Table
from tablesync.spec import TableSpec


def restore(
    replica: TableOrPath,
    source: Table,
    rejects: Table,
    spec: TableSpec,
    strict: bool = False,
) -> None:
    """Overwrite the source with the replica's valid rows after a failover.

    The overwrite is atomic and runs after validation. Columns added to the replica are included,
    and soft-deleted rows are excluded. Changes made since the last sync are lost; use
    ``restore_and_roll_forward`` to recover them.
    """
    _require_separate_locations(replica, source, rejects)
    load_keyed(
        _read_replica(source.spark, replica, spec), source, rejects, spec, strict
    )


def restore_and_roll_forward(
    replica: TableOrPath,
    feed: TableOrPath,
    control: DataFrame,
    source: Table,
    rejects: Table,
    spec: TableSpec,
    strict: bool = False,
) -> None:
    """Like ``restore``, but also replay each key's latest change feed write after the watermark.

    The restored source has an extra ``origin`` column, set to ``feed`` or ``replica``.
    """
    _require_separate_locations(replica, source, rejects)
    watermark = get_last_watermark(control, spec.name)
    feed_df = _read_change_feed(
        source.spark, feed, spec, TimeWindow("committed_at", first=watermark)
    )
    unsynced_df = feed_df.where(col("committed_at") > ntz_literal(watermark))
    replica_df = _read_replica(source.spark, replica, spec).where(has_valid_key(spec))
    with Scratch(source.spark) as scratch:
        replayed_df = scratch.keep(get_latest_writes(unsynced_df, spec))
        unchanged_df = salted_anti_join(replica_df, replayed_df.select(*spec.keys))
        restored_df = unchanged_df.withColumn("origin", lit("replica")).unionByName(
            replayed_df.withColumn("origin", lit("feed")), allowMissingColumns=True
        )
        load_keyed(restored_df, source, rejects, spec, strict)


def restore_point_in_time(
    feed: TableOrPath, target: Table, spec: TableSpec, as_of: datetime
) -> None:
    """Write a snapshot of the table at ``as_of`` to ``target``, which must not exist yet."""
    if target.exists():
        raise TableSyncError(f"There is a table at {target.path} already")
    feed_df = _read_change_feed(
        target.spark, feed, spec, TimeWindow("committed_at", last=as_of)
    )
    target.create(get_snapshot_as_of(feed_df, spec, as_of))


def _read_replica(
    spark: SparkSession, replica: TableOrPath, spec: TableSpec
) -> DataFrame:
    df = scan(spark, replica)
    if IS_DELETED in df.columns and IS_DELETED not in spec.columns:
        df = df.where(~col(IS_DELETED).eqNullSafe(True))
    return conform_to_schema(df, with_discovered_columns(spec, df.schema))


def _read_change_feed(
    spark: SparkSession, feed: TableOrPath, spec: TableSpec, window: TimeWindow
) -> DataFrame:
    df = scan(spark, feed, window)
    return conform_to_schema(
        df, with_discovered_columns(change_feed_of(spec), df.schema)
    )


def _require_separate_locations(replica: TableOrPath, *targets: Table) -> None:
    """Raise if any target path overlaps the replica, which is the only remaining copy."""

    def get_qualified_path(table: TableOrPath) -> str:
        path = table if isinstance(table, str) else table.path
        return Folder(targets[0].spark, path).qualified() + "/"

    replica_path = get_qualified_path(replica)
    for target_path in map(get_qualified_path, targets):
        if target_path.startswith(replica_path) or replica_path.startswith(target_path):
            raise TableSyncError(
                f"Restoring into {target_path} would write to the replica"
            )
