"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``lit(datetime)``, ``timestampdiff``, ``date_trunc`` and ``date_format`` all convert through the
session time zone, which can shift a watermark by hours or lose an hour in a daylight-saving gap.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    hour,
    lit,
    make_dt_interval,
    rpad,
    split_part,
    substring_index,
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default clock for jobs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"Expected a wall-clock time without a zone, got {timestamp}")
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def micros_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(ntz_literal(EPOCH), timestamp)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``; 0.9 s to 1.1 s gives 1."""
    epoch = ntz_literal(EPOCH)
    boundary_count = floor(seconds_between(epoch, end)) - floor(
        seconds_between(epoch, start)
    )
    return boundary_count.cast("bigint")


def add_hours(timestamp: Column, hours: Column) -> Column:
    return timestamp + make_dt_interval(hours=hours.cast("int"))


def hour_start(timestamp: Column) -> Column:
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), hour(timestamp))


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS.ffffff``, always with six fractional digits."""
    text = timestamp.cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)
