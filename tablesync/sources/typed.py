"""Schema enforcement and column defaults for declared tables."""

import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    current_user,
    from_json,
    inline,
    lit,
    localtimestamp,
)
from pyspark.sql.types import DataType, DecimalType, StructType

from tablesync.errors import SchemaMismatch
from tablesync.schemas import METADATA_FIELDS
from tablesync.sources.time_window import TimeWindow, scan_parquet
from tablesync.spec import Field, Generated, TableSpec

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_WIDENINGS = {
    ("date", "timestamp_ntz"),
    *(
        (source_type, "double")
        for source_type in ("tinyint", "smallint", "int", "float")
    ),
}


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in their declared order and types, matching case-insensitively.

    Extra columns are dropped. Raises ``SchemaMismatch`` if a column is missing (it is never filled
    with nulls) or cannot be losslessly widened to its declared type.
    """
    if df.dtypes == [(field.name, field.type) for field in spec.fields]:
        return df
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    missing = [name for name in spec.columns if name not in actual_types]
    if missing:
        raise SchemaMismatch(
            f"{spec.name} lacks declared columns: {', '.join(missing)}"
        )
    declared_schema = StructType.fromDDL(spec.ddl)
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual.simpleString()}"
        for column in declared_schema
        if not _is_lossless_cast(actual := actual_types[column.name], column.dataType)
    ]
    if mismatches:
        raise SchemaMismatch(
            f"{spec.name} does not have its declared types: {'; '.join(mismatches)}"
        )
    # Avoid unnecessary aliases: each one doubles the optimizer's work on a filter over many columns.
    selected_df = df.select(*(f"`{name}`" for name in spec.columns))
    to_cast = (
        column
        for column in declared_schema
        if column.dataType != actual_types[column.name]
    )
    return selected_df.withColumns(
        {c.name: selected_df[f"`{c.name}`"].cast(c.dataType) for c in to_cast}
    )


def _is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``target_type`` can represent every value of ``source_type``."""
    type_names = source_type.simpleString(), target_type.simpleString()
    if type_names[0] in (type_names[1], "void") or type_names in _WIDENINGS:
        return True
    limits = _get_numeric_limits(source_type), _get_numeric_limits(target_type)
    return all(limits) and all(source <= target for source, target in zip(*limits))


def _get_numeric_limits(dtype: DataType) -> tuple[int, int] | None:
    """Return the maximum integer magnitude and scale of an integral or decimal type, else None."""
    if isinstance(dtype, DecimalType):
        return 10 ** (dtype.precision - dtype.scale) - 1, dtype.scale
    bits = _INTEGER_BITS.get(dtype.simpleString())
    return bits and (2 ** (bits - 1), 0)


def read_parquet(
    spark: SparkSession, path: str, spec: TableSpec, window: TimeWindow | None = None
) -> DataFrame:
    return conform_to_schema(scan_parquet(spark, path, window), spec)


def create_single_row(
    spark: SparkSession, values: Mapping[str, object], spec: TableSpec
) -> DataFrame:
    """Create a single-row DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    row = from_json(
        lit(json.dumps(values, default=str)), spec.ddl, {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(array(row)))


def get_default_value(field: Field, now: Column, user: Column) -> Column:
    """Return the default value for a column omitted from an insert."""
    generated = {Generated.CURRENT_TIME: now, Generated.CURRENT_USER: user}
    value = (
        generated[field.default] if field.default in generated else lit(field.default)
    )
    return value.cast(field.type)


def apply_defaults(
    df: DataFrame,
    spec: TableSpec,
    now: Column | None = None,
    user: Column | None = None,
) -> DataFrame:
    """Fill missing columns with their defaults before an insert. Explicit nulls stay null.

    ``now`` and ``user`` default to the session's local timestamp and current user.
    """
    now = localtimestamp() if now is None else now
    user = current_user() if user is None else user
    input_columns = {name.lower() for name in df.columns}
    missing_fields = [field for field in spec.fields if field.name not in input_columns]
    defaults = (
        get_default_value(field, now, user).alias(field.name)
        for field in missing_fields
    )
    return conform_to_schema(df.select("*", *defaults), spec)


def get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def with_discovered_columns(spec: TableSpec, schema: StructType) -> TableSpec:
    """Return ``spec`` plus the undeclared columns of ``schema``, excluding metadata columns."""
    known = {*spec.columns, *(field.name for field in METADATA_FIELDS)}
    new_fields = (
        Field(name, dtype)
        for name, dtype in get_column_types(schema).items()
        if name not in known
    )
    return replace(spec, fields=(*spec.fields, *new_fields))


def require_columns(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has every ``expected`` column with the same type."""
    actual_types = get_column_types(actual)
    mismatches = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'missing')}"
        for name, sql_type in get_column_types(expected).items()
        if actual_types.get(name) != sql_type
    ]
    if mismatches:
        raise SchemaMismatch(f"Schemas do not match: {'; '.join(mismatches)}")
