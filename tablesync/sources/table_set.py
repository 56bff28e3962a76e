"""The tables of one deployment or export, stored under a common root directory."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.files import Folder, without_globbing
from tablesync.sources.time_window import TimeWindow, scan_parquet
from tablesync.sources.typed import conform_to_schema
from tablesync.sources.table import Table
from tablesync.spec import TableSpec

# A writable table, or the path of plain Parquet files.
TableOrPath = Table | str


def scan(
    spark: SparkSession, table: TableOrPath, window: TimeWindow | None = None
) -> DataFrame:
    return (
        scan_parquet(spark, table, window)
        if isinstance(table, str)
        else table.read(window)
    )


class TableSet:
    """Resolves names to writable tables (``<folder>/<name>``) or plain Parquet (``<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def parquet_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def find(self, name: str) -> TableOrPath:
        table = self.table(name)
        path = self.parquet_path(name)
        if not table.exists() and Folder(self.spark, path).exists():
            return without_globbing(path)
        return table

    def scan(self, name: str, window: TimeWindow | None = None) -> DataFrame:
        """Read a table's current rows without enforcing a declared schema."""
        return scan(self.spark, self.find(name), window)

    def read(self, spec: TableSpec, window: TimeWindow | None = None) -> DataFrame:
        return conform_to_schema(self.scan(spec.name, window), spec)
