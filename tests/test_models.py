"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tablesync.functions.wallclock import ntz_literal
from tablesync.models import anomalies, duration, error_clusters, forecast, risk
from tablesync.plans import predictions
from tablesync.plans.catalog import all_plans
from tablesync.schemas import RUN_LOG, RUN_LOG_CHANGES, SYNC_CONTROL
from tablesync.sources.table_set import TableSet
from tests.hostile import write_empty_tables, write_hostile_tables
from tests.support import (
    attempt,
    collect_row_counts,
    create_df,
    run_plans_concurrently,
    fetch_sql_rows,
)

CUTOFF = datetime(2024, 3, 4)
MODELS = {
    name: plan for name, plan in all_plans().items() if hasattr(predictions, name)
}


@pytest.fixture(scope="module")
def held_out(spark, data_root):
    futures = run_plans_concurrently(MODELS, spark, data_root / "sf0.1")
    return lambda name: futures[name].result().rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TableSet(spark, str(data_root / "sf0.01"))


def compute_auc(rows) -> float:
    negative_scores = sorted(row.risk for row in rows if not row.failed)
    positive_scores = [row.risk for row in rows if row.failed]
    ranks = (
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    )
    return mean(ranks) / 2 / len(negative_scores)


def test_duration_model_outperforms_median_baseline(held_out, data_root):
    sql = f"""
        SELECT median(epoch(sync_end_timestamp - sync_start_timestamp)) FROM sync_control
        WHERE sync_status = 'SUCCESS' AND sync_start_timestamp < '{CUTOFF}'"""
    ((baseline,),) = fetch_sql_rows(sql, data_root / "sf0.1")
    rows = held_out("sync_duration_model")
    error = mean(abs(math.log(row.predicted_sec / row.actual_sec)) for row in rows)
    assert error < 0.5 * mean(abs(math.log(baseline / row.actual_sec)) for row in rows)


def test_failure_models_exceed_auc_thresholds(held_out):
    assert compute_auc(held_out("sync_failure_risk")) > 0.75
    assert compute_auc(held_out("run_failure_model")) > 0.7


def test_forecast_outperforms_mean_baseline(held_out, data_root):
    sql = """
        SELECT count(DISTINCT change_id) / (42 * 24) FROM run_log_changes
        WHERE committed_at < '2024-03-11'"""
    ((baseline,),) = fetch_sql_rows(sql, data_root / "sf0.1")
    rows = held_out("change_volume_forecast")
    error = median(abs(row.predicted_writes - row.actual_writes) for row in rows)
    assert error < 0.6 * median(abs(baseline - row.actual_writes) for row in rows)


def overwrite_values_since(df, time_col, cutoff, **values):
    should_overwrite = col(time_col) >= ntz_literal(cutoff)
    return df.withColumns(
        {
            name: when(should_overwrite, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def test_duration_predictions_ignore_holdout_end_timestamps(tables):
    control_df = tables.read(SYNC_CONTROL).where(
        "sync_end_timestamp > sync_start_timestamp"
    )
    delayed_end = expr("sync_end_timestamp + INTERVAL 1 HOUR")
    delayed_df = overwrite_values_since(
        control_df, "sync_start_timestamp", CUTOFF, sync_end_timestamp=delayed_end
    )
    expected_df, actual_df = (
        duration.predict_sync_durations(df, CUTOFF) for df in (control_df, delayed_df)
    )
    assert collect_row_counts(expected_df.drop("actual_sec")) == collect_row_counts(
        actual_df.drop("actual_sec")
    )


def test_sync_risk_ignores_current_and_future_outcomes(tables):
    control_df = tables.read(SYNC_CONTROL).where("sync_status IN ('SUCCESS', 'FAILED')")
    last_day_df = control_df.where("sync_start_timestamp > TIMESTAMP_NTZ '2024-03-17'")
    cutoff_id = last_day_df.agg(F.median("sync_run_id").cast("bigint")).first()[0]
    cutoff_id = (
        control_df.where(col("sync_run_id") >= cutoff_id)
        .agg(F.min("sync_run_id"))
        .first()[0]
    )
    status = when(col("sync_run_id") >= cutoff_id, "FAILED").otherwise(
        col("sync_status")
    )
    expected_df, actual_df = (
        risk.predict_sync_failures(df, CUTOFF)
        .where(col("sync_run_id") <= cutoff_id)
        .drop("failed")
        for df in (control_df, control_df.withColumn("sync_status", status))
    )
    assert collect_row_counts(expected_df) == collect_row_counts(actual_df)


def test_run_risk_ignores_holdout_outcomes(tables):
    runs_df = tables.read(RUN_LOG).where("pipeline_run_status IN ('SUCCESS', 'FAILED')")
    relabeled_df = overwrite_values_since(
        runs_df, "pipeline_start_dt", CUTOFF, pipeline_run_status=" failed "
    )
    expected_df, actual_df = (
        risk.predict_run_failures(df, CUTOFF)
        for df in (runs_df, relabeled_df.repartition(5))
    )
    assert collect_row_counts(expected_df.drop("failed")) == collect_row_counts(
        actual_df.drop("failed")
    )


def test_forecast_ignores_data_in_forecast_horizon(tables):
    feed_df = tables.read(RUN_LOG_CHANGES)
    expected_df, actual_df = (
        forecast.forecast_hourly_writes(df, date(2024, 3, 11)).drop("actual_writes")
        for df in (feed_df, feed_df.where("committed_at < TIMESTAMP_NTZ '2024-03-11'"))
    )
    assert collect_row_counts(expected_df) == collect_row_counts(actual_df)


@pytest.mark.parametrize("write_tables", [write_hostile_tables, write_empty_tables])
def test_predictions_are_finite_on_edge_case_tables(
    strained_spark, tmp_path, write_tables
):
    futures = run_plans_concurrently(MODELS, strained_spark, write_tables(tmp_path))
    rows = {name: future.result().rows for name, future in futures.items()}
    assert all(0 < row.predicted_sec < math.inf for row in rows["sync_duration_model"])
    assert all(
        0 < row.risk < 1
        for row in rows["sync_failure_risk"] + rows["run_failure_model"]
    )
    assert len({row.hour_start for row in rows["change_volume_forecast"]}) == 168
    assert all(
        0 <= row.predicted_writes < math.inf for row in rows["change_volume_forecast"]
    )


def timed(run_id, start, duration_sec, row_count, **overrides):
    end = start + timedelta(seconds=duration_sec)
    timestamps = {"sync_start_timestamp": start, "sync_end_timestamp": end}
    return attempt(
        run_id,
        "SUCCESS",
        rows_inserted=row_count,
        rows_updated=0,
        **timestamps,
        **overrides,
    )


def test_duration_model_handles_single_training_row(spark):
    rows = [timed(1, CUTOFF - timedelta(days=1), 5, 0), timed(2, CUTOFF, 1, 2**63 - 1)]
    (row,) = duration.predict_sync_durations(
        create_df(spark, rows, SYNC_CONTROL), CUTOFF
    ).collect()
    assert row.predicted_sec == pytest.approx(5, rel=1e-3)


def test_anomalies_are_scored_by_table_and_time_of_day(spark):
    rng = random.Random(0)

    def make_baseline_attempt(hour):
        size = 10_000 if hour % 24 < 6 else 100
        start = CUTOFF + timedelta(hours=hour)
        return timed(hour, start, rng.uniform(4, 6), int(size * rng.uniform(0.8, 1.2)))

    rows = [make_baseline_attempt(hour) for hour in range(24 * 7)]
    rows[2]["rows_inserted"], rows[14]["rows_inserted"] = 100, 10_000
    rows[40]["sync_end_timestamp"] += timedelta(minutes=5)
    rows[60] |= {"rows_inserted": 1_000_000, "sync_end_timestamp": None}
    rows[61] |= {
        "rows_inserted": None,
        "sync_end_timestamp": CUTOFF + timedelta(days=9),
    }
    rows += [timed(500 + n, CUTOFF + timedelta(hours=5 * n), 0.2, 0) for n in range(8)]
    new_table_volumes = [90, 100, 120, 900_000]
    rows += [
        timed(1000 + n, CUTOFF, 5, size, table_name="new")
        for n, size in enumerate(new_table_volumes)
    ]

    anomaly_rows = anomalies.detect_sync_anomalies(
        create_df(spark, rows, SYNC_CONTROL)
    ).collect()
    assert {(row.sync_run_id, row.metric, row.score > 0) for row in anomaly_rows} == {
        (2, "volume", False),
        (14, "volume", True),
        (40, "duration", True),
        (60, "volume", True),
        (61, "duration", True),
        (1003, "volume", True),
    }


def test_error_message_variants_are_clustered_by_cause(spark):
    # Synthetic error messages, one list per cause.
    messages_by_cause = [
        [
            "Timed out after 30 s waiting for a lock on 'orders'",
            "timed out after 7 s waiting for a lock on 'items'\n  at step 3",
            "Gave up waiting for a lock, timed out",
        ],
        [
            "Disk /mnt/a_1 has no space left",
            "No space left on disk",
            "no space left on device",
        ],
        [
            "Cannot reach db-1.example.invalid today",
            "Cannot reach cache.example.invalid",
        ],
        ["締め処理 9 が未完了", "締め処理12が未完了"],
        [None, "", "404"],
    ]
    rows = [
        (label, message)
        for label, messages in enumerate(messages_by_cause)
        for message in messages
    ]
    clusters = defaultdict(list)
    errors_df = spark.createDataFrame(rows, "truth int, message string")
    for row in error_clusters.cluster_errors(errors_df).collect():
        clusters[row.cluster_id].append((row.truth, row.cluster_size))
    assert sorted(clusters.values()) == [
        [(label, len(messages))] * len(messages)
        for label, messages in enumerate(messages_by_cause)
    ]
