"""The incremental sync and its variants, run on copies of the replica and the control table."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tablesync.functions.wallclock import ntz_literal
from tablesync.jobs import sync
from tablesync.jobs.control import ControlTable, SyncRun, init_control
from tablesync.jobs.summary import refresh_summary
from tablesync.operators.capture import has_status, get_last_watermark
from tablesync.operators.monitoring import with_message
from tablesync.plans.dataset import EXPORT_TIME, Dataset
from tablesync.schemas import (
    COUNTERS,
    RUN_LOG,
    RUN_LOG_REPLICA,
    RUN_STEPS,
    RUN_STEPS_REPLICA,
    RUNNING,
    SYNC_CONTROL,
)
from tablesync.sources.layout import PartitionSpec
from tablesync.sources.scratch import materialize
from tablesync.sources.table import FILE, Table
from tablesync.sources.time_window import TimeWindow
from tablesync.spec import TableSpec

OUTCOME_COLUMNS = ("watermark_from", "watermark_to", *COUNTERS)


def row_count(table: Table) -> Column:
    return lit(table.read().count()).cast("bigint")


def logged_rows(control: ControlTable, runs: Iterable[SyncRun]) -> DataFrame:
    """Return the control table rows for the given runs."""
    return control.read().where(
        col("sync_run_id").isin([run.sync_run_id for run in runs])
    )


def _sync_and_read_replica(data: Dataset, pair: sync.TablePair) -> DataFrame:
    sync.sync_once(pair, data.control(), raise_on_error=True)
    return pair.replica.read()


def sync_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one audited sync and return the replica."""
    data = Dataset(spark, data_dir)
    return _sync_and_read_replica(data, data.pair())


def sync_with_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Sync, reprocessing the ``lookback`` window before the watermark, and return the replica."""
    data = Dataset(spark, data_dir)
    return _sync_and_read_replica(data, data.pair(lookback=lookback))


def sync_up_to_now(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Sync up to ``now``, deferring future-dated rows to a later run, and return the replica."""
    data = Dataset(spark, data_dir)
    pair = data.pair(settle=timedelta(0))
    sync.sync_once(pair, data.control(lambda: now), raise_on_error=True)
    return pair.replica.read()


def sync_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, soft-deleting rows that are no longer in the source, and return the replica."""
    data = Dataset(spark, data_dir)
    return _sync_and_read_replica(data, data.pair(mark_deletes=True))


def sync_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the run steps, adding new source columns, and return the replica."""
    data = Dataset(spark, data_dir)
    return _sync_and_read_replica(
        data, data.pair(RUN_STEPS, RUN_STEPS_REPLICA, add_columns=True)
    )


def control_reset_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replica after a redeployment, where an empty control table forces a full sync."""
    data = Dataset(spark, data_dir)
    pair = data.pair()
    control = init_control(data.new_table(SYNC_CONTROL.name), replace=True)
    sync.sync_once(pair, control, raise_on_error=True)
    return pair.replica.read()


def sync_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control rows and result messages for a sync and a subsequent no-op sync."""
    data = Dataset(spark, data_dir)
    pair, control = data.pair(), data.control()
    runs = [sync.sync_once(pair, control) for _ in range(2)]
    return with_message(logged_rows(control, runs))


def sync_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the run log and run steps with a shared control table and return per-table results."""
    data = Dataset(spark, data_dir)
    pairs = [data.pair(), data.pair(RUN_STEPS, RUN_STEPS_REPLICA)]
    control = data.control()
    runs = sync.sync_many(pairs, control)
    row_counts = (
        when(col("table_name") == p.spec.name, row_count(p.replica)) for p in pairs
    )
    return logged_rows(control, runs).select(
        "table_name",
        *OUTCOME_COLUMNS,
        "sync_status",
        coalesce(*row_counts).alias("replica_rows"),
    )


def sync_in_batches(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Sync the backlog in ``batches`` timestamp ranges and return each batch's logged result."""
    data = Dataset(spark, data_dir)
    control = data.control()
    runs = sync.sync_in_batches(data.pair(), control, batches, raise_on_error=True)
    batch_numbers = (
        when(col("sync_run_id") == run.sync_run_id, n) for n, run in runs.items()
    )
    batch_no = coalesce(*batch_numbers, lit(None).cast("int")).alias("batch_no")
    return logged_rows(control, runs.values()).select(batch_no, *OUTCOME_COLUMNS)


def sync_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics showing that two concurrent syncs of a table are equivalent to one sync."""
    data = Dataset(spark, data_dir)
    pair, control = data.pair(), data.control()
    runs = sync.sync_many([pair, pair], control)
    return logged_rows(control, runs).agg(
        count_distinct("sync_run_id").alias("new_run_ids"),
        count_if(has_status(RUNNING)).alias("still_running"),
        ntz_literal(get_last_watermark(control.read(), RUN_LOG.name)).alias(
            "watermark_to"
        ),
        *(F.sum(name).alias(name) for name in COUNTERS),
        row_count(pair.replica).alias("replica_rows"),
    )


def sync_partitioned_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica partitioned by day.

    Return each partition's row count before and after the sync, and whether its files changed.
    """
    data = Dataset(spark, data_dir)
    partition = PartitionSpec.daily(time="pipeline_start_dt", name="start_date")
    replica = data.new_table(RUN_LOG_REPLICA.name).create(
        data.read(RUN_LOG_REPLICA), partition
    )

    def count_rows_per_file(count_col: str) -> DataFrame:
        df = spark.read.schema(f"{RUN_LOG.ddl}, {partition.name} date").parquet(
            replica.path
        )
        by_file = df.groupBy(partition.name, col("_metadata.file_name").alias(FILE))
        return materialize(by_file.agg(count("*").alias(count_col)))

    before_df = count_rows_per_file("rows_before")
    pair = sync.TablePair(RUN_LOG, data.find(RUN_LOG.name), replica)
    sync.sync_once(pair, data.control(), raise_on_error=True)

    sum_exprs = [
        zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    ]
    return (
        before_df.unionByName(
            count_rows_per_file("rows_after"), allowMissingColumns=True
        )
        .groupBy(partition.name, FILE)
        .agg(*sum_exprs)
        .groupBy(partition.name)
        .agg(
            *sum_exprs,
            bool_or(col("rows_before") != col("rows_after")).alias("rewritten"),
        )
    )


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query statistics at each table's stable path with SQL before, during and after a sync."""
    data = Dataset(spark, data_dir)
    tables = {
        spec: data.writable(spec) for spec in (RUN_LOG, RUN_LOG_REPLICA, SYNC_CONTROL)
    }
    paths = {spec: table.plain_path() for spec, table in tables.items()}
    watermark, stage_stats = data.watermark(), []

    def record_stats(stage: str) -> None:
        stats = (
            _query_table_stats(spark, spec, path, watermark)
            for spec, path in paths.items()
        )
        stats_df = reduce(DataFrame.union, stats)
        stage_stats.append(materialize(stats_df.select(lit(stage).alias("stage"), "*")))

    def record_stats_and_read_source() -> DataFrame:
        record_stats("running")
        return tables[RUN_LOG].read(TimeWindow(RUN_LOG.stamp, first=watermark))

    record_stats("before")
    pair = sync.TablePair(
        RUN_LOG, record_stats_and_read_source, tables[RUN_LOG_REPLICA]
    )
    sync.sync_once(pair, ControlTable(tables[SYNC_CONTROL]), raise_on_error=True)
    record_stats("after")
    return reduce(DataFrame.union, stage_stats)


def _query_table_stats(
    spark: SparkSession, spec: TableSpec, path: str, watermark: datetime
) -> DataFrame:
    timestamp_col = spec.stamp or "watermark_to"
    return spark.sql(f"SELECT * FROM parquet.`{path.replace('`', '``')}`").agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("n_rows"),
        count_distinct(spec.key).alias("n_keys"),
        F.max(timestamp_col).alias("latest_stamp"),
        count_if(col(timestamp_col) > ntz_literal(watermark)).alias("newer_rows"),
    )


def sync_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replica's daily summary table, run a sync, and return the refreshed summary."""
    data = Dataset(spark, data_dir)
    pair = data.pair()
    summary = data.new_table("run_log_summary")
    refresh_summary(pair.replica, summary)
    sync.sync_once(pair, data.control(), raise_on_error=True)
    refresh_summary(pair.replica, summary)
    return summary.read()
