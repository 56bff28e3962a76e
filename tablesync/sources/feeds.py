"""Parquet streaming sources for live feeds and replays of stored tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.files import Folder
from tablesync.sources.table_set import TableSet
from tablesync.spec import TableSpec

_REPLAY_ROWS_PER_FILE = 100_000


def read_feed(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, using the declared schema."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    tables: TableSet, spec: TableSpec, num_batches: int, spool: str
) -> DataFrame:
    """Replay a stored table in about ``num_batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files. A plain Parquet table with enough files is streamed in
    place. Any other table is first split into files in the new staging directory ``spool``,
    preserving row contents and order.
    """
    df = tables.read(spec)
    path = tables.parquet_path(spec.name)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2) or tables.table(spec.name).exists():
        rows_per_file = min(math.ceil(df.count() / num_batches), _REPLAY_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(spool)
        path = spool
        num_files = len(Folder(tables.spark, spool).data_files())
    return read_feed(
        tables.spark, path, spec, files_per_batch=math.ceil(num_files / num_batches)
    )
