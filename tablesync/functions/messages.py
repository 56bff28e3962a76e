"""Sync result message formatting and error message normalization."""

from collections.abc import Mapping
from datetime import datetime
from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
)

# Result messages returned to the caller of a sync. Placeholders are control table columns.
SUCCESS_MESSAGE = (
    "Sync completed. Run ID: {sync_run_id}. Rows inserted: {rows_inserted}. "
    "Rows updated: {rows_updated}. Watermark: {watermark_from} -> {watermark_to}"
)
FAILURE_MESSAGE = "Sync failed. Run ID: {sync_run_id}. Error: {error_message}"


def message_column(template: str) -> Column:
    """Render a template from the row's columns. Return null if any referenced column is null."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            parts.append(col(field_name).cast("string"))
    return concat(*parts)


def message_text(template: str, values: Mapping[str, object]) -> str:
    """Render a template from Python values, formatting timestamps to match ``message_column``."""
    return template.format_map(
        {name: _format_value(value) for name, value in values.items()}
    )


def _format_value(value: object) -> str:
    has_fraction = isinstance(value, datetime) and value.microsecond
    return str(value).rstrip("0") if has_fraction else str(value)


def error_signature(message: Column) -> Column:
    """Normalize the first line of an error message so that similar errors compare equal.

    Mask quoted names as ``?`` and numbers as ``#``, lowercase ASCII and collapse whitespace.
    """
    first_line = regexp_extract(coalesce(message, lit("")), r"\A[^\r\n]*", 0)
    masked = regexp_replace(regexp_replace(first_line, "'[^']*'", "?"), "[0-9]+", "#")
    lowercased = translate(masked, ascii_uppercase, ascii_lowercase)
    return trim(regexp_replace(lowercased, r"[ \t]+", " "))
