"""Validate key, not-null and max-length constraints, which Parquet does not enforce."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tablesync.functions.rows import all_of, any_of, first_matching_label
from tablesync.operators.merge import KEY_COUNT, count_rows_per_key
from tablesync.operators.skew import lookup
from tablesync.sources.scratch import Scratch
from tablesync.spec import TableSpec

NOT_NULL = "not_null"
UNIQUE = "unique"
MAX_LENGTH = "max_length"


def has_non_null_key(spec: TableSpec) -> Column:
    return all_of(col(key).isNotNull() for key in spec.keys)


def has_valid_key(spec: TableSpec) -> Column:
    """Check that the key is neither null nor the table's placeholder key."""
    if spec.placeholder_key is None:
        return has_non_null_key(spec)
    return has_non_null_key(spec) & any_of(
        col(key) != spec.placeholder_key for key in spec.keys
    )


def _build_violation_conditions(spec: TableSpec) -> dict[str, dict[str, Column]]:
    """Build the violation conditions for row-level constraints, keyed by rule and column."""
    return {
        NOT_NULL: {
            field.name: isnull(field.name) for field in spec.fields if field.required
        },
        MAX_LENGTH: {
            field.name: length(field.name) > field.max_length
            for field in spec.fields
            if field.max_length is not None
        },
    }


def get_first_violated_rule(spec: TableSpec) -> Column:
    """Return the first rule the row violates (``NOT_NULL``, then ``MAX_LENGTH``), or null."""
    return first_matching_label(
        {
            rule: any_of(checks.values())
            for rule, checks in _build_violation_conditions(spec).items()
        }
    )


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations per constraint in a single scan, returning ``rule, column_name, n_rows``.

    For ``UNIQUE``, only duplicates beyond the first row of each key are counted.
    """
    checks = [
        (rule, column, condition)
        for rule, by_column in _build_violation_conditions(spec).items()
        for column, condition in by_column.items()
    ]
    per_key = df.groupBy(*spec.keys).agg(
        F.count("*").alias("copies"),
        *(
            count_if(condition).alias(f"{rule}:{column}")
            for rule, column, condition in checks
        ),
    )
    counts = [(rule, column, col(f"{rule}:{column}")) for rule, column, _ in checks]
    counts.append(
        (UNIQUE, ",".join(spec.keys), when(has_non_null_key(spec), col("copies") - 1))
    )
    summaries = [
        struct(
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            zeroifnull(F.sum(count)).alias("n_rows"),
        )
        for rule, column, count in counts
    ]
    return per_key.agg(array(*summaries).alias("lines")).select(inline("lines"))


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and rejected rows for a keyed table. Rejected rows include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, spec: TableSpec, scratch: Scratch) -> ValidationResult:
    """Validate rows from an unconstrained source before loading them into a keyed table.

    Rows with null or placeholder keys are dropped, and identical rows are deduplicated. If a key
    still has multiple rows, all are rejected because the correct one cannot be determined. Only
    flagged rows are deduplicated and materialized in ``scratch``; the rest pass through unchanged.
    """
    keys, columns = spec.keys, df.columns
    keyed = df.where(has_valid_key(spec))
    is_duplicate = col(KEY_COUNT) > 1
    reason = col("_reason")
    duplicate_keys = scratch.keep(count_rows_per_key(keyed, keys).where(is_duplicate))
    checked = lookup(keyed, duplicate_keys, keys).withColumn(
        "_reason", get_first_violated_rule(spec)
    )
    is_flagged = isnotnull(KEY_COUNT) | reason.isNotNull()

    flagged = scratch.keep(
        checked.where(is_flagged).select(*columns, reason).distinct()
    )
    rechecked = lookup(flagged, count_rows_per_key(flagged, keys), keys).withColumn(
        "_reason", when(is_duplicate, UNIQUE).otherwise(reason)
    )
    valid_after_dedup = rechecked.where(reason.isNull()).select(*columns)
    return ValidationResult(
        accepted=checked.where(~is_flagged).select(*columns).union(valid_after_dedup),
        rejected=rechecked.where(reason.isNotNull()).select(
            *columns, reason.alias("reason")
        ),
    )
