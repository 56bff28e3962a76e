"""Streaming replication from a change feed, as an alternative to polling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tablesync.jobs.arranging import compact
from tablesync.jobs.control import ControlTable, OpenRun
from tablesync.jobs.merging import MergeResult, merge_into
from tablesync.operators.history import get_max_row_per_key
from tablesync.sources.typed import require_columns
from tablesync.sources.table import Table
from tablesync.spec import TableSpec
from tablesync.streaming.sinks import MicroBatch, StreamOptions, for_each_batch


def sync_stream(
    change_feed: DataFrame,
    replica: Table,
    control: ControlTable,
    spec: TableSpec,
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert each micro-batch of changes into the replica as one audited sync run.

    Changes can arrive late, so they are not filtered by the stored watermark. Instead, a change
    only overwrites rows that are older by timestamp, then by ``change_id``, which is added to the
    replica as a column. This also makes batch replays idempotent. Changes with a null timestamp
    are ignored. A failed batch is logged and stops the query, so that a restart replays it.
    """
    order_columns = [spec.stamp, "change_id"]

    def upsert_batch(batch: MicroBatch) -> None:
        def merge(_: OpenRun) -> MergeResult:
            changes_df = batch.rows.where(isnotnull(spec.stamp)).select(
                *spec.columns, "change_id"
            )
            target = replica.state().widened([change_feed.schema["change_id"]])
            require_columns(changes_df.schema, target.schema)
            return merge_into(
                target,
                get_max_row_per_key(changes_df, spec.keys, order_columns),
                spec,
                order_columns,
            )

        control.audited(spec.name, merge, raise_on_error=True)
        compact(replica, spec.keys)
        compact(control.table, ["sync_run_id"])

    return for_each_batch(change_feed, upsert_batch, options)
