"""Skew-tolerant running aggregates and lag/lead values over groups of any size.

A standard window sends a whole group to one task, which fails when one table accounts for a third
of the control rows or when there is no partition key. Here a group larger than one split (see
``skew``) is range-partitioned into *blocks*. The window runs within each block, and the carry-over
from the other blocks is merged in from a summary with one row per block. Results are exact
regardless of the block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tablesync.operators.skew import (
    SAMPLES_PER_SPLIT,
    join_null_safe,
    get_max_splits,
    materialize_for_broadcast,
    sample_for_skew,
)

_BLOCK = "_block"
_BOUNDARIES = "_cuts"
_CARRY = "_far"


@dataclass(frozen=True)
class _ScanDirection:
    """A scan's sort order, and the aggregate that selects the last value in that order."""

    sort: Callable[[str], Column]
    last_by: Callable[[Column, Column], Column]

    def window(
        self, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        return Window.partitionBy(*group_cols).orderBy(*map(self.sort, order_cols))


_PRECEDING = _ScanDirection(asc, max_by)
_FOLLOWING = _ScanDirection(desc, min_by)


@dataclass(frozen=True)
class ScanAggregate:
    """An aggregation of ``value`` over a range of rows, ignoring nulls.

    ``combine(near, far)`` merges the results of two adjacent ranges. Without an ``aggregate``,
    the nearest value is used.
    """

    value: Column
    combine: Callable[[Column, Column], Column]
    aggregate: Callable[[Column], Column] | None = None
    never_null: bool = False

    def over_rows_passed(self, value: Column, window: WindowSpec) -> Column:
        if self.never_null:
            return lag(value).over(window)
        agg_expr = (
            self.aggregate(value) if self.aggregate else last(value, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def over_block(self, direction: _ScanDirection, sort_key: Column) -> Column:
        if self.aggregate:
            return self.aggregate(self.value)
        return direction.last_by(self.value, when(self.value.isNotNull(), sort_key))


def largest(value: Column) -> ScanAggregate:
    return ScanAggregate(value, greatest, F.max)


def running_min(value: Column) -> ScanAggregate:
    return ScanAggregate(value, least, F.min)


def total(value: Column) -> ScanAggregate:
    """Build a running sum that is 0 over an empty frame."""
    return ScanAggregate(
        value, lambda near, far: zeroifnull(near) + zeroifnull(far), F.sum
    )


def nearest_non_null(value: Column) -> ScanAggregate:
    """Select the nearest non-null value in the scan direction."""
    return ScanAggregate(value, coalesce)


def adjacent_value(value: Column) -> ScanAggregate:
    """Select the adjacent row's value: a faster ``nearest_non_null`` for non-nullable values."""
    return ScanAggregate(value, coalesce, never_null=True)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within their groups, created by ``in_order``. All scans share one shuffle."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _has_blocks: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, _rows=self._rows.where(condition))

    def looking_back(self, **aggregates: ScanAggregate) -> OrderedRows:
        """Add columns that aggregate the group's preceding rows, excluding the current row."""
        return self.scan(back=aggregates, ahead={})

    def looking_ahead(self, **aggregates: ScanAggregate) -> OrderedRows:
        """Add columns that aggregate the group's following rows, excluding the current row."""
        return self.scan(back={}, ahead=aggregates)

    def scan(
        self, back: Mapping[str, ScanAggregate], ahead: Mapping[str, ScanAggregate]
    ) -> OrderedRows:
        """Aggregate preceding and following rows together, summarising the blocks only once."""
        scans = [(name, agg, _PRECEDING) for name, agg in back.items()]
        scans += [(name, agg, _FOLLOWING) for name, agg in ahead.items()]
        partition_cols = [*self._group, _BLOCK] if self._has_blocks else self._group
        result_df = self._rows.withColumns(
            {
                name: agg.over_rows_passed(
                    agg.value, direction.window(partition_cols, self._order)
                )
                for name, agg, direction in scans
            }
        )
        if self._has_blocks:
            carry_df = broadcast(self._other_blocks(scans))
            result_df = join_null_safe(result_df, carry_df, partition_cols, "left")
        for name, agg, _ in scans:
            carry = col(_CARRY)[name] if self._has_blocks else lit(None)
            result_df = result_df.withColumn(name, agg.combine(col(name), carry))
        return replace(self, _rows=result_df.drop(_CARRY))

    def _other_blocks(
        self, scans: Sequence[tuple[str, ScanAggregate, _ScanDirection]]
    ) -> DataFrame:
        """Compute each block's carry-over from the other blocks: at most two rows per boundary."""
        sort_key = struct(*self._order)
        block_aggs = (
            agg.over_block(direction, sort_key).alias(name)
            for name, agg, direction in scans
        )
        carry_exprs = (
            agg.over_rows_passed(
                col(name), direction.window(self._group, [_BLOCK])
            ).alias(name)
            for name, agg, direction in scans
        )
        return (
            self._rows.where(isnotnull(_BLOCK))
            .groupBy(*self._group, _BLOCK)
            .agg(*block_aggs)
            .select(*self._group, _BLOCK, struct(*carry_exprs).alias(_CARRY))
        )


def in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    like: DataFrame | None = None,
) -> OrderedRows:
    """Prepare rows for ordered scans.

    Only identical rows may tie on ``order_cols``; ``group_cols`` may be empty. The input is counted
    and sampled eagerly. Pass ``like`` to sample a similarly distributed DataFrame that is cheaper
    to read, such as a change feed before deduplication.
    """
    sample_df = sample_for_skew(
        (df if like is None else like).select(*group_cols, *order_cols)
    )
    boundaries_df = (
        None if sample_df is None else _cuts(sample_df, group_cols, order_cols)
    )
    if boundaries_df is None:
        return OrderedRows(df, group_cols, order_cols, False)

    if group_cols:
        df = join_null_safe(df, boundaries_df, group_cols, "left")
    else:
        df = df.withColumn(_BOUNDARIES, boundaries_df.scalar())
    max_boundaries = get_max_splits(df.sparkSession)
    df = with_count_below(
        df, _BLOCK, col(_BOUNDARIES), struct(*order_cols), max_boundaries
    )
    df = df.withColumn(_BLOCK, when(col(_BOUNDARIES).isNotNull(), col(_BLOCK))).drop(
        _BOUNDARIES
    )
    return OrderedRows(df, group_cols, order_cols, True)


def _cuts(
    sample_df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame | None:
    """Compute the block boundaries of each large group. The sample size bounds the result size."""
    sort_keys = sort_array(collect_list(struct(*order_cols)))
    boundaries = F.filter(
        sort_keys, lambda _, index: (index + 1) % SAMPLES_PER_SPLIT == 0
    )
    return materialize_for_broadcast(
        sample_df.groupBy(*group_cols)
        .agg(boundaries.alias(_BOUNDARIES))
        .where(size(_BOUNDARIES) > 0)
    )


def with_count_below(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, max_length: int
) -> DataFrame:
    """Add the number of elements of an ascending array that are strictly less than ``value``.

    This is a binary search with one projection per step, so that it stays in generated code.
    Elements beyond the first ``max_length`` may not be counted.
    """
    count = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        candidate_count = count + 2**power
        is_below = get(sorted_array, candidate_count - 1) < value
        df = df.withColumn(output_col, when(is_below, candidate_count).otherwise(count))
    # The generator blocks predicate pushdown, which would triple a filter's size at each step.
    return df.withColumn(output_col, explode(array(count)))
