"""Low-cost statistics for sizing and validating a sync, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    length,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablesync.operators.history import timestamp_lag_micros, writer_column
from tablesync.spec import Field, TableSpec

# HyperLogLog with 2^15 registers has a relative standard error of about 0.6%.
_HLL_LOG_REGISTERS = 15
# A KLL sketch of this size has a normalized rank error below 0.1%.
_KLL_SIZE = 8192
_PERCENTILES = (50, 95, 99)


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch from hashes, since it supports few types and ignores empty strings."""
    hashed = when(isnotnull(columns[0]), xxhash64(*columns))
    return hll_sketch_agg(hashed, _HLL_LOG_REGISTERS)


def estimate_timestamp_lag_percentiles(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Estimate timestamp-to-commit lag percentiles per writer, for sizing the lookback window."""
    delays = (
        feed.where(isnotnull(spec.stamp))
        .select(
            writer_column(spec), "change_id", timestamp_lag_micros(spec).alias("delay")
        )
        .distinct()
    )
    writer = delays.columns[0]
    ranks = array(*(lit(percentile / 100) for percentile in _PERCENTILES))
    quantiles = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("delay", _KLL_SIZE), ranks
    )
    return (
        delays.groupBy(writer)
        .agg(count("*").alias("writes"), quantiles.alias("quantiles"))
        .select(
            writer,
            "writes",
            *(
                col("quantiles")[i].alias(f"p{p}_us")
                for i, p in enumerate(_PERCENTILES)
            ),
        )
    )


def estimate_changed_keys(feed: DataFrame, spec: TableSpec) -> DataFrame:
    """Estimate the distinct keys changed on each commit date and in its trailing 7-day window.

    The feed is scanned once to build daily sketches, which are merged for the weekly estimates.
    """
    daily_sketches = feed.groupBy(col("committed_at").cast("date").alias("day")).agg(
        _distinct_sketch(*spec.keys).alias("sketch")
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("commit_date"))
        .agg(
            F.max(daily_estimate).alias("keys_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("keys_week"),
        )
        .where("keys_day IS NOT NULL")
    )


def find_heavy_hitters(df: DataFrame, column: str, min_per_mille: int) -> DataFrame:
    """Return the values of ``column`` that occur at least ``min_per_mille`` times per 1,000 rows.

    Counts are exact: with partial aggregation, they shuffle little more data than a sketch would.
    """
    return (
        df.groupBy(column)
        .agg(count("*").alias("est_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .where(col("est_rows") * 1000 >= col("total_rows") * min_per_mille)
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute each column's null count, max length and approximate distinct count in one scan."""

    def build_profile(field: Field) -> Column:
        max_length = F.max(length(field.name)) if field.type == "string" else lit(None)
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(field.name)).alias("null_rows"),
            max_length.cast("int").alias("max_length"),
            hll_sketch_estimate(_distinct_sketch(field.name)).alias("distinct_values"),
        )

    return df.agg(array(*map(build_profile, spec.fields)).alias("lines")).select(
        inline("lines")
    )
