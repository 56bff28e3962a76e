"""Split a large change set into watermark ranges. Rows with equal timestamps share a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    percentile_approx,
    zeroifnull,
)

from tablesync.functions.wallclock import epoch_micros
from tablesync.operators.ordered import in_order, largest, total, with_count_below
from tablesync.spec import TableSpec


def exact_batch_boundaries(
    changes_df: DataFrame, spec: TableSpec, num_batches: int
) -> DataFrame:
    """Return ``batch_no`` and ``watermark_to`` for each non-empty batch, using exact ranks.

    A timestamp belongs to batch ``ceil(num_batches * inclusive cumulative rows / total rows)``.
    """
    timestamp_counts_df = changes_df.groupBy(spec.stamp).agg(count("*").alias("own"))
    ordered_counts = in_order(timestamp_counts_df, [], [spec.stamp], like=changes_df)
    return (
        ordered_counts.looking_back(earlier=total(col("own")))
        .rows.withColumn("everything", changes_df.agg(count("*")).scalar())
        .groupBy(
            expr(
                f"int(({num_batches:d} * (earlier + own) - 1) div everything + 1) AS batch_no"
            )
        )
        .agg(F.max(spec.stamp).alias("watermark_to"))
    )


def approx_batch_boundaries(
    changes_df: DataFrame,
    spec: TableSpec,
    watermark: Column,
    num_batches: int,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``num_batches`` similarly sized ranges with exact row counts, or none for empty input.

    One scan approximates the quantiles and another counts the rows between them, without shuffling
    the timestamps. Ignoring ties, a range's size is off by at most ``2 / accuracy`` of all rows.
    """
    timestamps_df = changes_df.select(
        spec.stamp, epoch_micros(col(spec.stamp)).cast("double").alias("at")
    )
    probabilities = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    boundaries = timestamps_df.agg(
        percentile_approx("at", probabilities, accuracy)
    ).scalar()
    bucketed_df = with_count_below(
        timestamps_df.withColumn("limits", boundaries),
        "passed",
        col("limits"),
        col("at"),
        num_batches,
    )
    batch_stats_df = bucketed_df.groupBy((col("passed") + 1).alias("batch_no")).agg(
        F.max(spec.stamp).alias("latest"), count("*").alias("n_rows")
    )
    batch_numbers_df = changes_df.sparkSession.range(1, num_batches + 1).selectExpr(
        "int(id) AS batch_no"
    )
    ordered_batches = in_order(
        batch_numbers_df.join(batch_stats_df, "batch_no", "left"),
        [],
        ["batch_no"],
        like=batch_numbers_df,
    )
    return (
        ordered_batches.looking_back(earlier=largest(col("latest")))
        .rows.select(
            "batch_no",
            coalesce("earlier", watermark).alias("watermark_from"),
            coalesce("latest", "earlier").alias("watermark_to"),
            zeroifnull("n_rows").alias("n_rows"),
        )
        .where("watermark_to IS NOT NULL")
    )
