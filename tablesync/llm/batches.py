"""Running array code inside Spark tasks, on batches of bounded size.

Working arrays are many times as large as the text they describe, so batches are cut by bytes and
not by rows. A text is never cut: one that exceeds ``BATCH_BYTES`` is a batch of its own.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])

Columns = Mapping[str, pa.Array | np.ndarray | list]


def batch_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array | np.ndarray | list],
    returns: str,
) -> Callable[..., Column]:
    """A column function from ``compute``, which maps Arrow arrays to one value for each row."""
    configure_workers(spark)
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(*columns: pa.Array) -> pa.Array:
        parts = [
            _to_arrow_array(compute(*batch), kind) for batch in _iter_batches(columns)
        ]
        return pa.chunked_array(parts, kind).combine_chunks()

    run.__name__ = _get_function_name(compute)
    return arrow_udf(run, returns)


def map_batches(
    rows: DataFrame, compute: Callable[..., Columns], returns: str
) -> DataFrame:
    """Rows from ``compute``, which maps the Arrow columns of ``rows`` to any number of new rows."""
    configure_workers(rows.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def run(transfers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for transfer in transfers:
            for batch in _iter_batches(transfer.columns):
                made = compute(*batch)
                yield pa.record_batch(
                    [_to_arrow_array(made[f.name], f.type) for f in schema], schema
                )

    run.__name__ = _get_function_name(compute)
    return rows.mapInArrow(run, returns)


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_lengths(values: pa.Array) -> np.ndarray:
    """The elements of each list, or the bytes of each string; 0 for a null."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _get_function_name(function: Callable) -> str:
    """What query plans call the function."""
    return getattr(function, "func", function).__name__.strip("_")


def _iter_batches(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
    """Consecutive slices of the columns, each of about ``BATCH_BYTES`` or of a single row."""
    sizes = np.zeros(len(columns[0]))
    for column in columns:
        is_uniform = pa.types.is_primitive(column.type) or pa.types.is_struct(
            column.type
        )
        weights = np.ones(len(column)) if is_uniform else get_lengths(column)
        sizes += weights * (column.nbytes / max(weights.sum(), 1))
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1, np.searchsorted(ends, ends[start] - sizes[start] + BATCH_BYTES)
        )
        yield [column[start:stop] for column in columns]
        start = stop


def configure_workers(spark: SparkSession) -> None:
    """Keep Arrow transfers small unless the user chose a size, and let workers find the package.

    The search path matters to a local session that runs from a checkout. On a cluster the package
    is installed on the executors or sent with ``--py-files``.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * BATCH_BYTES)
    environment = spark.sparkContext.environment
    folders = [
        folder
        for folder in environment.get("PYTHONPATH", "").split(os.pathsep)
        if folder
    ]
    if _PACKAGE_PARENT not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([*folders, _PACKAGE_PARENT])
