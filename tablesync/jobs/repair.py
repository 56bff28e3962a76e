"""Deduplicate and repair a replica. Neither job touches the control table or a watermark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tablesync.functions.rows import first_matching_label
from tablesync.jobs.editing import replace_keys
from tablesync.jobs.merging import add_metadata_columns
from tablesync.operators.constraints import has_valid_key
from tablesync.operators.history import get_max_row_per_key
from tablesync.operators.merge import KEY_COUNT, count_rows_per_key
from tablesync.operators.reconcile import with_replica_status
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch, materialize
from tablesync.sources.table import IDENTITY, Table
from tablesync.spec import TableSpec


def deduplicate_replica(replica: Table, archive: Table, spec: TableSpec) -> None:
    """Keep only the latest row per valid key, breaking timestamp ties by greatest column values.

    Each distinct row is appended to ``archive`` with its ``removed_copies`` count before removal.
    Only rows with duplicate keys are compared, and only affected files are rewritten.
    """
    state = replica.state()
    columns = state.schema.names
    is_valid_key = has_valid_key(spec)
    needs_cleanup = ~is_valid_key | isnotnull(KEY_COUNT)
    with Scratch(replica.spark) as scratch:
        key_counts_df = count_rows_per_key(state.read().where(is_valid_key), spec.keys)
        duplicate_keys_df = scratch.keep(key_counts_df.where(col(KEY_COUNT) > 1))
        files = state.files_of(
            lookup(state.located(), duplicate_keys_df, spec.keys).where(needs_cleanup)
        )
        if not files:
            return
        df = lookup(state.read(files), duplicate_keys_df, spec.keys)
        row_counts_df = scratch.keep(
            count_rows_per_key(df.where(needs_cleanup), columns)
        )
        candidates_df = row_counts_df.where(is_valid_key).drop(KEY_COUNT)
        latest_df = get_max_row_per_key(
            candidates_df, spec.keys, [spec.stamp, *columns]
        )

        signed_counts_df = row_counts_df.unionByName(
            latest_df.withColumn(KEY_COUNT, lit(-1))
        )
        removed_df = signed_counts_df.groupBy(*columns).agg(
            F.sum(KEY_COUNT).alias("removed_copies")
        )
        archive_state = archive.state_or_empty(removed_df.schema)
        replica_id = state.notes[IDENTITY]
        if not archive_state.has_applied(replica_id, state.version):
            archive_state.append(
                removed_df.where("removed_copies > 0"), {replica_id: state.version}
            )
        state.rewrite(
            files, df.where(~needs_cleanup).select(*columns).unionByName(latest_df)
        )


def repair_replica(source_df: DataFrame, replica: Table, spec: TableSpec) -> DataFrame:
    """Ensure each source key has exactly one replica row, equal to the source row.

    Returns each source key with its ``repair``: inserted, collapsed, updated or none. Only declared
    columns are compared, but repairs also copy any other columns the tables share. Replica rows
    with no matching source key are left unchanged.
    """
    state = replica.state()
    repair_conditions = {
        "inserted": col(KEY_COUNT) == 0,
        "collapsed": col(KEY_COUNT) > 1,
        "updated": ~col("is_healthy"),
    }
    repair_action = first_matching_label(repair_conditions, otherwise="none").alias(
        "repair"
    )
    report_df = materialize(
        with_replica_status(source_df, state.read(), spec).select(
            *spec.keys, repair_action
        )
    )
    repair_keys_df = report_df.where(col("repair") != "none").select(*spec.keys)
    if not repair_keys_df.isEmpty():
        replacement_df = source_df.join(repair_keys_df, list(spec.keys), "left_semi")
        replace_keys(
            state,
            repair_keys_df,
            add_metadata_columns(replacement_df, state.schema).to(state.schema),
        )
    return report_df
