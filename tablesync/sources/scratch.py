"""Intermediate results, materialized as Parquet in the shared ``spark.checkpoint.dir`` directory.

Materialized data survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer an actual size instead of an estimate.
"""

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablesync.errors import TableSyncError
from tablesync.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lasting: list[ManagedFolder] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_temp_dir()
    raise TableSyncError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tablesync-")


class Scratch(ManagedFolder):
    """A private scratch directory for one operation. As a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark), "tablesync")
        self._spark = spark

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in this directory and return a DataFrame that reads them back."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def until_exit(self) -> "Scratch":
        """Retain the directory for lazy results until application exit or ``release_materialized``."""
        self.discard_at_exit()
        _lasting.append(self)
        return self

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for a lazy result to read later; see ``Scratch.until_exit``."""
    return Scratch(rows.sparkSession).until_exit().keep(rows)


def release_materialized() -> None:
    """Delete all materialized results. For long-running applications that have consumed them."""
    while _lasting:
        _lasting.pop().discard()
