"""Forecast the hourly write volume of a source."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    datediff,
    explode,
    hour,
    least,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    zeroifnull,
)

from tablesync.functions.wallclock import hour_start
from tablesync.models.effects import exact_sum
from tablesync.operators.backlog import generate_hours
from tablesync.sources.scratch import materialize

_HALF_LIFE_DAYS = 21
# Cap hourly writes at this multiple of the median: larger spikes are bulk updates, not seasonality.
_BULK_FACTOR = 3


def forecast_hourly_writes(
    feed_df: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast hourly writes for ``horizon_days`` days from prior history, alongside actual counts.

    Each forecast is the weekday's mean volume times that hour's share of daily writes. Recent weeks
    have more weight. The feed is scanned once; all later steps use hourly aggregates.
    """
    hourly_df = materialize(
        feed_df.groupBy(hour_start(col("committed_at")).alias("hour_start")).agg(
            count_distinct("change_id").alias("writes")
        )
    )
    calendar_cols = {
        "day": col("hour_start").cast("date"),
        "weekday": weekday(col("hour_start").cast("date")),
        "hour": hour("hour_start"),
    }
    weight = F.pow(lit(0.5), datediff(lit(start_date), "day") / _HALF_LIFE_DAYS)
    history_df = hourly_df.withColumns(calendar_cols).where(
        col("day") < lit(start_date)
    )
    medians_df = history_df.groupBy("hour").agg(median("writes").alias("usual"))
    train_df = history_df.join(medians_df, "hour").withColumn(
        "weighted", weight * least("writes", _BULK_FACTOR * col("usual"))
    )

    # Days without writes have no rows but still count towards their weekday's mean.
    date_spine_df = history_df.agg(F.min("day").alias("first")).select(
        explode(sequence("first", date_sub(lit(start_date), 1))).alias("day")
    )
    weekday_totals_df = (
        date_spine_df.groupBy(weekday("day").alias("weekday"))
        .agg(exact_sum(weight).alias("days"))
        .join(
            train_df.groupBy("weekday").agg(exact_sum("weighted").alias("on_weekday")),
            "weekday",
        )
    )
    hour_totals_df = train_df.groupBy("hour").agg(
        exact_sum("weighted").alias("in_hour")
    )
    hour_share = try_divide("in_hour", train_df.agg(exact_sum("weighted")).scalar())
    start_time = datetime.combine(start_date, time.min)
    horizon_df = generate_hours(
        feed_df.sparkSession, start_time, 24 * horizon_days, "hour_start"
    )
    return (
        horizon_df.withColumns(calendar_cols)
        .join(weekday_totals_df, "weekday", "left")
        .join(hour_totals_df, "hour", "left")
        .join(hourly_df, "hour_start", "left")
        .select(
            "hour_start",
            zeroifnull("writes").alias("actual_writes"),
            zeroifnull(try_divide("on_weekday", "days") * hour_share).alias(
                "predicted_writes"
            ),
        )
    )
