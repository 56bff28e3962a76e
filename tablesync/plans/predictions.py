"""Train models on earlier log records and score the holdout period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablesync.models import anomalies, duration, error_clusters, forecast, risk
from tablesync.operators.capture import has_status
from tablesync.plans.dataset import EXPORT_TIME, Dataset
from tablesync.schemas import FAILED, RUN_LOG, RUN_LOG_CHANGES, SYNC_CONTROL

_HELD_OUT = timedelta(weeks=2)
_FORECAST_DAYS = 7


def sync_duration_model(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the actual and predicted duration of each successful sync in the last two weeks."""
    control_df = Dataset(spark, data_dir).read(SYNC_CONTROL)
    return duration.predict_sync_durations(control_df, trained_until=now - _HELD_OUT)


def sync_failure_risk(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the outcome and failure risk at start time of each sync run in the last two weeks."""
    control_df = Dataset(spark, data_dir).read(SYNC_CONTROL)
    return risk.predict_sync_failures(control_df, trained_until=now - _HELD_OUT)


def run_failure_model(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Return the outcome and failure risk at start time of each job run in the last two weeks."""
    runs_df = Dataset(spark, data_dir).read(RUN_LOG)
    return risk.predict_run_failures(runs_df, trained_until=now - _HELD_OUT)


def change_volume_forecast(
    spark: SparkSession, data_dir: str, now: datetime = EXPORT_TIME
) -> DataFrame:
    """Backtest the hourly write forecast against the last week's actual counts."""
    feed_df = Dataset(spark, data_dir).read(RUN_LOG_CHANGES)
    start_date = now.date() - timedelta(days=_FORECAST_DAYS)
    return forecast.forecast_hourly_writes(feed_df, start_date, _FORECAST_DAYS)


def error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the error messages of failed syncs and job runs by cause."""
    dataset = Dataset(spark, data_dir)
    sync_errors_df = (
        dataset.read(SYNC_CONTROL)
        .where(has_status(FAILED))
        .selectExpr("'sync_control'", "sync_run_id", "error_message")
    )
    run_errors_df = (
        dataset.read(RUN_LOG)
        .where("pipeline_exception_desc IS NOT NULL")
        .selectExpr("'run_log'", "pipeline_run_id", "pipeline_exception_desc")
    )
    return error_clusters.cluster_errors(
        sync_errors_df.union(run_errors_df).toDF("origin", "record_id", "message")
    )


def sync_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful syncs whose volume or duration is an outlier for their table and hour."""
    return anomalies.detect_sync_anomalies(Dataset(spark, data_dir).read(SYNC_CONTROL))
