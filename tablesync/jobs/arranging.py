"""Table partitioning, clustering and compaction to keep merges cheap. Row data is unchanged."""

import math
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame

from tablesync.errors import WriteConflict
from tablesync.sources.files import Folder, without_globbing
from tablesync.sources.layout import PartitionSpec, cluster_by_keys
from tablesync.sources.publishing import SHORT_LIVED
from tablesync.sources.table import Table, compute_net_file_changes

TARGET_FILE_BYTES = 128 << 20
# Commit label for writes that change only the file layout.
REARRANGED_METADATA = {"rearranged": True}

_COMPACTED_AT = "compacted_at"
_MAX_COMMITS_SCANNED = 200


def copy_into(table: Table, df: DataFrame, keys: Sequence[str]) -> Table:
    """Create a table from stored rows with lowercase column names, partitioned by key if large."""
    df = df.toDF(*map(str.lower, df.columns))
    partition_spec = PartitionSpec.by_key(df, keys[0]) if keys else None
    return table.create(
        cluster_by_keys(df, keys) if partition_spec else df, partition_spec
    )


def import_parquet(table: Table, parquet_path: str, keys: Sequence[str]) -> Table:
    """Create a table from Parquet files: in place if they are at its path, otherwise by copying."""
    spark = table.spark
    if Folder(spark, parquet_path).qualified() == Folder(spark, table.path).qualified():
        return table.take_over()
    return copy_into(table, spark.read.parquet(without_globbing(parquet_path)), keys)


def partition_by_key(table: Table, keys: Sequence[str]) -> None:
    """Rewrite an unpartitioned table into partitions by key once it is large enough."""
    if not table.exists() or (snapshot := table.state()).folders:
        return
    if partition_spec := PartitionSpec.by_key(snapshot.read(), keys[0]):
        replace(snapshot, folders=partition_spec).replace_all(
            cluster_by_keys(snapshot.read(), keys), label=REARRANGED_METADATA
        )


def compact(table: Table, keys: Sequence[str], tolerated: int = 24) -> None:
    """Compact small files into key-sorted ones once more than ``tolerated`` commits accumulate.

    Candidate files come from the commit log, which avoids listing the table. If a concurrent writer
    replaces one of them first, compaction is deferred to the next call.
    """
    if table.version() <= tolerated:
        return
    snapshot = table.state()
    commits_since_compaction = snapshot.version - snapshot.notes.get(_COMPACTED_AT, 0)
    if commits_since_compaction <= tolerated:
        return
    _, added_files = compute_net_file_changes(
        list(
            islice(
                snapshot.writes(), min(commits_since_compaction, _MAX_COMMITS_SCANNED)
            )
        )
    )
    small_files = {
        name: size
        for name, size in added_files.items()
        if size < TARGET_FILE_BYTES // 4 and not name.startswith(SHORT_LIVED)
    }
    if len(small_files) > 1:
        compacted_df = cluster_by_keys(
            snapshot.read(small_files),
            keys,
            math.ceil(sum(small_files.values()) / TARGET_FILE_BYTES),
        )
        metadata = {_COMPACTED_AT: snapshot.version}
        with suppress(WriteConflict):
            snapshot.rewrite(
                small_files,
                compacted_df,
                metadata,
                REARRANGED_METADATA,
                self_contained=True,
            )
