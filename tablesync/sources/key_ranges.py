"""Partition pruning and data skipping for key lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnull,
    struct,
    try_divide,
    try_subtract,
)
from pyspark.sql.types import NumericType

from tablesync.functions.rows import any_of, literal
from tablesync.sources.table import TableState

_NUM_BUCKETS = 1024
_MAX_RANGES = 16


def scan_key_ranges(state: TableState, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the ``state.located()`` rows matching the first column of ``keys_df``.

    If the table is partitioned by that key, only the matching partitions are listed. Within them, a
    filter on a few key ranges lets Parquet skip files and pages using their statistics.
    """
    key_name, spec = keys_df.columns[0], state.folders
    partitions = (
        state.existing(spec.holding(keys_df)) if spec and spec.key == key_name else None
    )
    return state.located(partitions).where(_build_range_filter(keys_df, key_name))


def _build_range_filter(keys_df: DataFrame, key_name: str) -> Column:
    """Build a range filter covering the keys, split at the widest gaps to keep outliers cheap."""
    key, bucket = col(key_name), isnull(key_name)
    if isinstance(keys_df.schema[key_name].dataType, NumericType):
        min_key, max_key = (
            keys_df.agg(agg_fn(key_name)).scalar() for agg_fn in (F.min, F.max)
        )
        fraction = try_divide(_distance(min_key, key), _distance(min_key, max_key))
        bucket = struct(bucket, floor(fraction * _NUM_BUCKETS))
    bucket_bounds = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    ranges = sorted([low, high] for _, low, high in bucket_bounds if low is not None)

    splits = range(1, len(ranges))
    if len(ranges) > _MAX_RANGES:
        splits = sorted(
            sorted(splits, key=lambda i: ranges[i][0] - ranges[i - 1][1])[
                1 - _MAX_RANGES :
            ]
        )
    spans = zip([0, *splits], [*splits, len(ranges)]) if ranges else ()
    predicates = [
        key.between(literal(ranges[i][0]), literal(ranges[j - 1][1])) for i, j in spans
    ]
    return any_of(
        [*predicates, key.isNull()] if len(ranges) < len(bucket_bounds) else predicates
    )


def _distance(low: Column, high: Column) -> Column:
    """Return ``high - low`` as a double.

    Subtracts before casting unless that overflows, as doubles cannot separate large adjacent keys.
    """
    return coalesce(try_subtract(high, low).cast("double"), high.cast("double") - low)
