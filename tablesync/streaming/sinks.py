"""Helpers for starting streaming queries, and a shared upsert sink."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablesync.jobs.arranging import compact
from tablesync.jobs.editing import replace_keys
from tablesync.sources.scratch import Scratch
from tablesync.sources.table import Table, TableState

# State is never evicted, so keep it off-heap and avoid uploading a full snapshot after each batch.
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    With ``interval=None``, the query processes all available data and stops. When restarted with
    the same ``checkpoint``, it resumes after the last completed batch.
    """

    checkpoint: str
    interval: timedelta | None = timedelta(minutes=1)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays it with the same batch ID."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        """The progress marker to commit with a write to make it idempotent."""
        return {self.stream_id: self.number}

    def is_applied_to(self, state: TableState) -> bool:
        return state.has_applied(self.stream_id, self.number)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch of new or updated rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, stream_id or options.checkpoint, batch_id))

    if options.interval is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{options.interval.total_seconds():.3f} seconds"}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )


def upsert_aggregate(
    aggregate_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, replacing the groups updated by each batch.

    ``transform`` is applied to updated groups before writing; groups it filters out are deleted.
    """

    def replace_groups(batch: MicroBatch) -> None:
        with Scratch(table.spark) as scratch:
            updated_df = scratch.keep(batch.rows)
            output_df = transform(updated_df)
            replace_keys(
                table.state_or_empty(output_df.schema),
                updated_df.select(*keys),
                output_df,
            )
        compact(table, keys)

    with _use_rocksdb_state_store(aggregate_df.sparkSession):
        return for_each_batch(aggregate_df, replace_groups, options)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this context to RocksDB state, preserving explicit settings."""
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
