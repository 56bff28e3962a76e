"""Expressions over whole rows and keys."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    get,
    lit,
    transform,
    when,
)

from tablesync.functions.wallclock import ntz_literal


def literal(value: object) -> Column:
    """Create a literal like ``lit``, without time zone conversion or calendar rebasing."""
    if isinstance(value, datetime):
        return ntz_literal(value)
    return (
        lit(value.isoformat()).cast("date") if isinstance(value, date) else lit(value)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(otherwise))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions, in input order."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return array_compact(array(*labels))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 128-bit row hash as ``struct<high, low>``, to compare rows without shuffling them.

    Spark's hash functions skip nulls, so each value is hashed together with a null indicator;
    otherwise ``(null, 'a')`` would collide with ``('a', null)``.
    """
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )
