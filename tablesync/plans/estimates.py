"""Approximate statistics for tuning the lookback window, sync schedule and batch sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesync.functions.wallclock import ntz_literal
from tablesync.operators import batching, estimates
from tablesync.operators.capture import changed_rows
from tablesync.plans.dataset import Dataset
from tablesync.schemas import (
    INITIAL_WATERMARK,
    RUN_LOG,
    RUN_LOG_CHANGES,
    RUN_LOG_REPLICA,
)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 lag from update timestamp to commit time per writer."""
    feed_df = Dataset(spark, data_dir).read(RUN_LOG_CHANGES)
    return estimates.estimate_timestamp_lag_percentiles(feed_df, RUN_LOG)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct runs a daily or weekly sync would merge."""
    return estimates.estimate_changed_keys(
        Dataset(spark, data_dir).read(RUN_LOG_CHANGES), RUN_LOG
    )


def approx_hot_jobs(
    spark: SparkSession, data_dir: str, per_mille: int = 5
) -> DataFrame:
    """Find jobs that each account for at least ``per_mille`` per 1,000 change feed records."""
    feed_df = Dataset(spark, data_dir).read(RUN_LOG_CHANGES)
    return estimates.find_heavy_hitters(feed_df, "pipeline_id", per_mille)


def approx_batch_boundaries(
    spark: SparkSession, data_dir: str, batches: int = 16
) -> DataFrame:
    """Split a full sync of the run log into watermark ranges of roughly equal size."""
    watermark = ntz_literal(INITIAL_WATERMARK)
    changes_df = changed_rows(
        Dataset(spark, data_dir).read(RUN_LOG), RUN_LOG, watermark
    )
    return batching.approx_batch_boundaries(changes_df, RUN_LOG, watermark, batches)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source and replica columns as a quick check that needs no row-level join."""
    dataset = Dataset(spark, data_dir)
    source_profile_df, replica_profile_df = (
        estimates.profile_columns(dataset.read(spec), spec).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in (RUN_LOG, RUN_LOG_REPLICA)
    )
    return source_profile_df.union(replica_profile_df)
