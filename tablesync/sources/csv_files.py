"""Lossless writes and typed reads of CSV files with a header row.

Nulls are written as empty fields and empty strings as ``""``; embedded quotes are doubled.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.typed import conform_to_schema
from tablesync.spec import TableSpec

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain newlines, so files are not splittable and file count limits read parallelism.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a DataFrame as CSV files to a new directory."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=rows_per_file,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, spec: TableSpec, line_sep: str = "\n"
) -> DataFrame:
    """Read the declared columns by header name, in any order or case, without schema inference.

    Missing columns, values that cannot be parsed as their declared type, and inconsistent
    headers across files raise an error.
    """
    # Spark reads any value equal to `nullValue` as null, even when quoted. Use a sentinel that
    # cannot occur in the data so that only unquoted empty fields become null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": line_sep,
        "nullValue": uuid4().hex,
    }
    header = spark.read.options(**options).csv(path).columns
    column_types = {field.name: field.type for field in spec.fields}
    schema = ", ".join(
        f"`{name}` {column_types.get(name.lower(), 'string')}" for name in header
    )
    reader = spark.read.options(
        **options, mode="FAILFAST", enforceSchema="false"
    ).schema(schema)
    return conform_to_schema(reader.csv(path), spec)
