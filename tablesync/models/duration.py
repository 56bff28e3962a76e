"""Predict sync duration from the number of changed rows."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, least, lit, log, log1p

from tablesync.functions.wallclock import ntz_literal, seconds_between
from tablesync.models.effects import IDENTITY, apply_effects, fit_effects
from tablesync.operators.capture import get_successful_runs

# Knots of the duration spline on the log(1 + changes) scale: small syncs are dominated by fixed
# overhead, while large ones follow a power law.
_SPLINE_KNOTS = (0.0, 2.5, 5.0)
_PRIOR_ROWS = 3
# Clamp predictions, which can tend to zero or infinity far outside the training range.
_SHORTEST_SEC, _LONGEST_SEC = 1e-6, 1e9


def get_sync_durations(control_df: DataFrame) -> DataFrame:
    """Return ``changes`` and ``actual_sec`` for successful syncs with valid times and counters."""
    start = col("sync_start_timestamp")
    end = col("sync_end_timestamp")
    inserted = col("rows_inserted")
    updated = col("rows_updated")
    return (
        get_successful_runs(control_df)
        .where((end > start) & (inserted >= 0) & (updated >= 0))
        .select(
            "sync_run_id",
            "table_name",
            start,
            (inserted.cast("double") + updated).alias("changes"),
            seconds_between(start, end).cast("double").alias("actual_sec"),
        )
    )


def predict_sync_durations(control_df: DataFrame, trained_until: datetime) -> DataFrame:
    """Predict durations of syncs from ``trained_until`` onward, training only on earlier syncs.

    Log duration is modeled as a volume curve shared by all tables plus a per-table effect.
    Unseen tables use only the shared curve.
    """
    syncs_df = get_sync_durations(control_df).withColumn("target", log("actual_sec"))
    is_training = col("sync_start_timestamp") < ntz_literal(trained_until)
    scored_df = syncs_df.withColumn(
        "score", _fit_volume_curve(syncs_df.where(is_training))
    )
    table_effects = fit_effects(
        scored_df.where(is_training), [["table_name"]], IDENTITY, _PRIOR_ROWS
    )
    predicted_sec = least(greatest(exp("score"), lit(_SHORTEST_SEC)), lit(_LONGEST_SEC))
    return apply_effects(scored_df.where(~is_training), table_effects).select(
        "sync_run_id", "table_name", "actual_sec", predicted_sec.alias("predicted_sec")
    )


def _fit_volume_curve(train_df: DataFrame) -> Column:
    """Fit a piecewise linear model of ``target`` and return it as a column expression."""
    if train_df.isEmpty():
        return lit(0.0)
    terms = [greatest(log1p("changes") - knot, lit(0.0)) for knot in _SPLINE_KNOTS]
    features_df = train_df.select(
        array_to_vector(array(*terms)).alias("features"), "target"
    )
    model = LinearRegression(labelCol="target", solver="normal", regParam=0.001).fit(
        features_df
    )
    # Round the coefficients to remove floating-point noise caused by summation order.
    weighted_terms = (
        round(float(slope), 6) * term for slope, term in zip(model.coefficients, terms)
    )
    return sum(weighted_terms, lit(round(model.intercept, 6)))
