"""Predicate pushdown for time-range scans of Parquet tables.

Spark reports a filter on a ``timestamp_ntz`` column as pushed down but does not pass it on to
Parquet, so an incremental scan would decode the whole table every time. Here the time range is set
as a Parquet filter predicate in the reader options, which skips row groups and pages using their
statistics. It is only a hint: rows outside the range may be returned, so callers must still filter.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import spark_partition_id

from tablesync.functions.wallclock import EPOCH

# Predicates compare physical values, and a file may store timestamps in either of these units.
_UNITS = (timedelta(microseconds=1), timedelta(milliseconds=1))
# Smaller values would reach the JVM as 32-bit integers, which a predicate on a long column rejects.
_MIN_LONG_LITERAL = 2**31 + 1


@dataclass(frozen=True)
class TimeWindow:
    """A time range on ``column``, from ``first`` to ``last`` inclusive, optionally including nulls.

    The column name in the files must be all lowercase or all uppercase.
    """

    column: str
    first: datetime = datetime.min
    last: datetime = datetime.max
    with_nulls: bool = False

    @property
    def spellings(self) -> set[str]:
        return {self.column.lower(), self.column.upper()}

    def scan(
        self, spark: SparkSession, reader: DataFrameReader, paths: list[str]
    ) -> DataFrame:
        # Any filter that Spark pushes down would overwrite this predicate. A nondeterministic
        # condition blocks Spark's pushdown while still allowing column pruning.
        df = reader.options(**self._reader_options(spark)).parquet(*paths)
        return df.where(spark_partition_id() >= 0)

    def _reader_options(self, spark: SparkSession) -> dict[str, str]:
        filter_api = getattr(
            spark._jvm, "org.apache.parquet.filter2.predicate.FilterApi"
        )
        and_ = getattr(filter_api, "and")
        or_ = getattr(filter_api, "or")
        columns = [filter_api.longColumn(name) for name in sorted(self.spellings)]
        predicates = [
            and_(filter_api.gtEq(column, low), filter_api.ltEq(column, high))
            for column in columns
            for low, high in map(self._bounds, _UNITS)
        ]
        if self.with_nulls:
            predicates.append(
                reduce(and_, (filter_api.eq(column, None) for column in columns))
            )

        hadoop_conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(False)
        input_format = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetInputFormat"
        )
        input_format.setFilterPredicate(hadoop_conf, reduce(or_, predicates))
        return dict(hadoop_conf.getValByRegex("parquet"))

    def _bounds(self, unit: timedelta) -> tuple[int, int]:
        low, high = (
            (timestamp - EPOCH) // unit for timestamp in (self.first, self.last)
        )
        return (
            low if abs(low) >= _MIN_LONG_LITERAL else -_MIN_LONG_LITERAL,
            high if abs(high) >= _MIN_LONG_LITERAL else _MIN_LONG_LITERAL,
        )


def scan_parquet(
    spark: SparkSession, path: str, window: TimeWindow | None = None
) -> DataFrame:
    """Read Parquet files, pushing down ``window`` if they store its column as ``timestamp_ntz``."""
    df = spark.read.parquet(path)
    if window is None or not _stores_timestamp_ntz(df, window):
        return df
    return window.scan(spark, spark.read.schema(df.schema), [path])


def _stores_timestamp_ntz(df: DataFrame, window: TimeWindow) -> bool:
    files = df._jdf.inputFiles()
    is_partition_column = len(files) > 0 and f"/{window.column}=" in files[0].lower()
    is_timestamp_ntz = any(
        (name, "timestamp_ntz") in df.dtypes for name in window.spellings
    )
    return is_timestamp_ntz and not is_partition_column
