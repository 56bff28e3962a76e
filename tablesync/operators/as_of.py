"""As-of joins: match each row to the next or previous event in time, without a range join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, get, lit, sort_array, struct

from tablesync.operators.ordered import in_order, nearest_non_null, with_count_below
from tablesync.operators.skew import get_min_split_rows

_IS_EVENT = "_is_event"


@dataclass(frozen=True)
class AsOfJoin:
    """Add the single value column of ``events`` to ``rows``, matching on their ``time`` column.

    Events must have unique timestamps and small values, both non-null. Up to
    ``get_min_split_rows`` events (see ``skew``) are broadcast to every task and searched locally,
    which avoids shuffling ``rows``. Above that threshold, events and rows are unioned and sorted:
    ``row_id`` distributes rows with equal timestamps across partitions, and ``like`` has the same
    meaning as in ``in_order``.
    """

    rows: DataFrame
    events: DataFrame
    time: str
    row_id: Sequence[str]
    like: DataFrame | None = None

    def first_at_or_after(self) -> DataFrame:
        return self._join(ahead=True)

    def last_strictly_before(self) -> DataFrame:
        return self._join(ahead=False)

    def _join(self, ahead: bool) -> DataFrame:
        (value_col,) = set(self.events.columns) - {self.time}
        is_small = self.events.count() <= get_min_split_rows(self.rows.sparkSession)
        df = (
            self._by_search(value_col, ahead)
            if is_small
            else self._by_sorting(value_col, ahead)
        )
        return df.select(*self.rows.columns, col("_found").alias(value_col))

    def _by_search(self, value_col: str, ahead: bool) -> DataFrame:
        timeline = sort_array(collect_list(struct(self.time, value_col)))
        times, values = (
            self.events.agg(timeline[c]).scalar() for c in (self.time, value_col)
        )
        df = self.rows.withColumn("_times", times)
        max_events = get_min_split_rows(df.sparkSession)
        indexed = with_count_below(
            df, "_earlier", col("_times"), col(self.time), max_events
        )
        return indexed.withColumn(
            "_found", get(values, col("_earlier") - (0 if ahead else 1))
        )

    def _by_sorting(self, value_col: str, ahead: bool) -> DataFrame:
        like_df = None if self.like is None else self._with_events(self.like)
        sort_cols = [self.time, _IS_EVENT, *self.row_id]
        ordered = in_order(self._with_events(self.rows), [], sort_cols, like_df)
        fill_fn = ordered.looking_ahead if ahead else ordered.looking_back
        return fill_fn(_found=nearest_non_null(col(value_col))).rows.where(
            ~col(_IS_EVENT)
        )

    def _with_events(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_IS_EVENT, lit(False)).unionByName(
            self.events.withColumn(_IS_EVENT, lit(True)), allowMissingColumns=True
        )
