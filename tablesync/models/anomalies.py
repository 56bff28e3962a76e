"""Detect successful syncs with anomalous volume or duration for their table and time of day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    expm1,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    lit,
    log1p,
    percentile_approx,
    when,
)

from tablesync.functions.wallclock import seconds_between
from tablesync.operators.capture import get_successful_runs
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import materialize

_HOURS_PER_SLOT = 3
_NO_SLOT = -1
_MIN_SLOT_RUNS = 5
# Prior weight, in runs, of the pooled estimate when shrinking a table's baseline and spread.
_BASELINE_PRIOR_RUNS = 0.25
_SPREAD_PRIOR_RUNS = 8
# The 0.5 and 0.9 quantiles of the absolute value of a standard normal variable.
_MEDIAN_DEVIATION, _TAIL_DEVIATION = 0.6745, 1.645
# With fewer runs than this, the tail quantile could be the anomaly itself.
_MIN_TAIL_RUNS = 20
# Minimum log-scale standard deviation, so a quiet weekend is not flagged on a low-variance table.
_MIN_SPREAD = 0.3

_METRIC_KEY = ["metric", "is_idle"]
_SERIES_KEY = [*_METRIC_KEY, "table_name"]
_SLOT_KEY = [*_SERIES_KEY, "slot"]


def detect_sync_anomalies(control_df: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return one row per sync and ``metric`` whose absolute robust z-score reaches ``threshold``.

    The baseline is the table's median for that three-hour slot of the day, or its overall median
    if the slot has few runs. Log-scale medians keep the baseline robust to outliers. Every table is
    scored: those with few runs are shrunk towards the baseline and spread pooled across all tables.

    Each metric is scored wherever its own inputs are valid. Having no changes is normal, so idle
    syncs are scored only on duration, against other idle syncs. ``score`` is negative for values
    below the baseline.
    """
    metrics_df = _extract_metrics(control_df)
    with_baseline_df = lookup(
        metrics_df, _compute_baselines(metrics_df), _SLOT_KEY, "inner"
    )
    residual = col("level") - col("normal")
    # Poisson noise: small counts vary by about their square root from chance alone.
    poisson_noise = when(col("metric") == "volume", exp(-col("normal") / 2))
    score = residual / greatest("spread", poisson_noise, lit(_MIN_SPREAD))
    return (
        lookup(
            with_baseline_df,
            _estimate_spreads(with_baseline_df, F.abs(residual)),
            _SERIES_KEY,
            "inner",
            like=metrics_df,
        )
        .where(F.abs(score) >= threshold)
        .select(
            "sync_run_id",
            "table_name",
            "sync_start_timestamp",
            "metric",
            "observed",
            F.round(expm1("normal"), 3).alias("expected"),
            F.round(score, 2).alias("score"),
        )
    )


def _extract_metrics(control_df: DataFrame) -> DataFrame:
    start = col("sync_start_timestamp")
    end = col("sync_end_timestamp")
    inserted = col("rows_inserted")
    updated = col("rows_updated")
    change_count = when(
        (inserted >= 0) & (updated >= 0), inserted.cast("double") + updated
    )
    wide_df = get_successful_runs(control_df).select(
        when(change_count > 0, change_count).alias("volume"),
        when(end >= start, seconds_between(start, end).cast("double")).alias(
            "duration"
        ),
        "sync_run_id",
        "table_name",
        start,
        change_count.eqNullSafe(0).alias("is_idle"),
        coalesce(floor(hour(start) / _HOURS_PER_SLOT), lit(_NO_SLOT)).alias("slot"),
    )
    return (
        wide_df.unpivot(wide_df.columns[2:], None, "metric", "observed")
        .where(isnotnull("observed"))
        .withColumn("level", log1p("observed"))
    )


def _compute_baselines(metrics_df: DataFrame) -> DataFrame:
    medians_df = materialize(
        metrics_df.groupingSets([_METRIC_KEY, _SERIES_KEY, _SLOT_KEY], *_SLOT_KEY).agg(
            count("*").alias("runs"), percentile_approx("level", 0.5).alias("value")
        )
    )
    tables_df = _shrink_estimates(
        medians_df.where(isnull("slot")), _BASELINE_PRIOR_RUNS, "overall"
    )
    baseline = when(col("runs") >= _MIN_SLOT_RUNS, col("value")).otherwise(
        col("overall")
    )
    slots_df = medians_df.where(isnotnull("slot")).join(tables_df, _SERIES_KEY)
    return slots_df.select(*_SLOT_KEY, baseline.alias("normal"))


def _estimate_spreads(df: DataFrame, abs_residual: Column) -> DataFrame:
    """Estimate standard deviations as the larger of the median-based and tail-based estimates."""
    run_count = count("*")
    median_spread = percentile_approx(abs_residual, 0.5) / _MEDIAN_DEVIATION
    tail_spread = when(
        run_count >= _MIN_TAIL_RUNS,
        percentile_approx(abs_residual, 0.9) / _TAIL_DEVIATION,
    )
    spreads_df = df.groupingSets([_METRIC_KEY, _SERIES_KEY], *_SERIES_KEY).agg(
        run_count.alias("runs"), greatest(median_spread, tail_spread).alias("value")
    )
    return _shrink_estimates(materialize(spreads_df), _SPREAD_PRIOR_RUNS, "spread")


def _shrink_estimates(
    estimates_df: DataFrame, prior_runs: float, output_col: str
) -> DataFrame:
    """Shrink each table's ``value`` towards the estimate pooled across all tables.

    There are at most three pooled rows: volume, idle duration and non-idle duration.
    """
    pooled_df = estimates_df.where(isnull("table_name")).select(
        *_METRIC_KEY, col("value").alias("pooled")
    )
    run_count = col("runs")
    weighted_mean = (run_count * col("value") + prior_runs * col("pooled")) / (
        run_count + prior_runs
    )
    tables_df = estimates_df.where(isnotnull("table_name")).join(
        broadcast(pooled_df), _METRIC_KEY
    )
    return tables_df.select(*_SERIES_KEY, weighted_mean.alias(output_col))
