"""Source recovery and replica repair plans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablesync.functions.wallclock import ntz_literal
from tablesync.jobs import recovery, repair
from tablesync.jobs.rollback import roll_back
from tablesync.jobs.sync import sync_once
from tablesync.operators.capture import changed_rows
from tablesync.operators.skew import lookup
from tablesync.plans.dataset import Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_CHANGES, RUN_LOG_REPLICA, SYNC_CONTROL
from tablesync.sources.time_window import TimeWindow


def restore_after_failover(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Overwrite the source with the replica's valid rows and return the restored source."""
    data = Dataset(spark, data_dir)
    replica = data.find(RUN_LOG_REPLICA.name)
    source = data.writable(RUN_LOG)
    recovery.restore(replica, source, data.new_table("rejects"), RUN_LOG, strict)
    return source.read()


def restore_and_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source from the replica and replay changes committed after the last sync."""
    data = Dataset(spark, data_dir)
    source = data.new_table(RUN_LOG.name)
    recovery.restore_and_roll_forward(
        replica=data.find(RUN_LOG_REPLICA.name),
        feed=data.find(RUN_LOG_CHANGES.name),
        control=data.read(SYNC_CONTROL),
        source=source,
        rejects=data.new_table("rejects"),
        spec=RUN_LOG,
    )
    return source.read()


def restore_point_in_time(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 2, 29, 22)
) -> DataFrame:
    """Restore the run log as of ``moment`` from the change feed into a new table."""
    data = Dataset(spark, data_dir)
    restored = data.new_table("run_log_restored")
    recovery.restore_point_in_time(
        data.find(RUN_LOG_CHANGES.name), restored, RUN_LOG, moment
    )
    return restored.read()


def replica_rollback(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[datetime, ...] = (datetime(2024, 3, 15), datetime(2024, 3, 17)),
) -> DataFrame:
    """Sync up to each cutoff in ``cuts``, sync the rest, then roll back all but the first sync.

    Return the replica with the current ``watermark`` and a ``restored`` flag, which marks the
    rows that the next sync will overwrite again.
    """
    data = Dataset(spark, data_dir)
    pair, control = data.pair(), data.control()
    upper_bounds = [*(cutoff - timedelta.resolution for cutoff in cuts), datetime.max]
    runs = [
        sync_once(pair, control, until, raise_on_error=True) for until in upper_bounds
    ]
    roll_back(pair.replica, control, RUN_LOG, runs[1].sync_run_id)

    window = TimeWindow(RUN_LOG.stamp, first=control.watermark(RUN_LOG.name))
    reverted_df = changed_rows(
        data.read(RUN_LOG, window), RUN_LOG, ntz_literal(window.first)
    )
    reverted_df = reverted_df.select(RUN_LOG.key, lit(True).alias("restored"))
    flagged_df = lookup(pair.replica.read(), reverted_df, RUN_LOG.keys).fillna(
        {"restored": False}
    )
    return flagged_df.withColumn("watermark", ntz_literal(window.first))


def replica_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the replica and return it with each key's original row count in ``copies``."""
    data = Dataset(spark, data_dir)
    replica = data.writable(RUN_LOG_REPLICA)
    removed = data.new_table("removed").create_empty(
        f"{RUN_LOG.ddl}, removed_copies bigint"
    )
    repair.deduplicate_replica(replica, removed, RUN_LOG)
    counts = (
        removed.read()
        .groupBy(RUN_LOG.key)
        .agg((F.sum("removed_copies") + 1).alias("copies"))
    )
    return replica.read().join(counts, RUN_LOG.key, "left").fillna({"copies": 1})


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica with the source and return it with each row's ``repair`` action."""
    data = Dataset(spark, data_dir)
    replica = data.writable(RUN_LOG_REPLICA)
    repair_log_df = repair.repair_replica(data.read(RUN_LOG), replica, RUN_LOG)
    return lookup(replica.read(), repair_log_df, RUN_LOG.keys).fillna(
        {"repair": "kept"}
    )
