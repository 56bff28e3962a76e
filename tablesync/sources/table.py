"""Writable tables: plain Parquet directories with atomic commits.

Vanilla Spark can neither update a Parquet table nor safely overwrite one that it is reading. Here
Spark writes replacement files to a staging directory, and ``publishing`` swaps them in. The table
directory holds only current rows, so any engine can read it. If two writers start from the same
state, only one succeeds. A DataFrame must be consumed before a later write retires its files.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from itertools import count, takewhile
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tablesync.errors import TableSyncError, WriteConflict
from tablesync.sources.files import Folder, ManagedFolder, plain_path, without_globbing
from tablesync.sources.layout import PartitionSpec
from tablesync.sources.publishing import SHORT_LIVED, Write, WriteLog
from tablesync.sources.time_window import TimeWindow
from tablesync.sources.typed import require_columns

FILE = "_file"
# Property that distinguishes a table from an earlier one at its path. Reset on overwrite or truncate.
IDENTITY = "identity"

_HAS_SHORT_LIVED = "has_short_lived_files"
_WRITE_MARKER = "write-in-progress"

# Rows to write. Small driver-side inputs, such as a control row, are written without a Spark job.
Rows = DataFrame | Sequence[Mapping[str, object]]


def _create_properties() -> dict[str, object]:
    return {IDENTITY: uuid4().hex}


@dataclass(frozen=True)
class Table:
    """A writable table at ``path``. The handle is stateless; everything is read from storage."""

    spark: SparkSession
    path: str

    @property
    def log(self) -> WriteLog:
        return WriteLog(self.spark, self.path)

    def version(self) -> int:
        """Return the number of commits so far."""
        return self.log.latest_version()

    def exists(self) -> bool:
        return self.version() > 0

    def state(self) -> TableState:
        log = self.log
        if (commit := log.read(log.latest_version())) is None:
            raise TableSyncError(f"There is no table at {self.path}")
        log.carry_out(commit)
        return TableState.after(self, commit)

    def state_or_empty(self, schema: StructType | str) -> TableState:
        """Return the current state, or an empty state whose first write creates the table."""
        return self.state() if self.exists() else self._unborn(schema)

    def read(self, window: TimeWindow | None = None) -> DataFrame:
        """Read the current rows. Short-lived rows that are replaced during a query are omitted."""
        while True:
            state = self.state()
            with suppress(WriteConflict):
                df = state.read(window=window, short_lived=False)
                break
        return (
            df.union(state.short_lived_rows())
            if _HAS_SHORT_LIVED in state.notes
            else df
        )

    def plain_path(self) -> str:
        """Return a stable path where any Parquet reader sees exactly the table's rows and columns."""
        partition_spec = self.state().folders
        return without_globbing(self.path) + (
            f"/{partition_spec.name}=*" if partition_spec else ""
        )

    def create(
        self, df: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> Table:
        """Create the table from ``df``. Raises ``WriteConflict`` if it already exists."""
        replace(self._unborn(df.schema), folders=partition_spec).append(df)
        return self

    def create_empty(self, schema: StructType | str) -> Table:
        self._unborn(schema).append([])
        return self

    def take_over(self) -> Table:
        """Convert the existing Parquet files at ``path`` to a table in place, without copying."""
        df = self.spark.read.parquet(without_globbing(self.path))
        is_mixed_case = any(
            name not in (name.lower(), name.upper()) for name in df.columns
        )
        if is_mixed_case or Folder(self.spark, self.path).last_name("*=*"):
            raise TableSyncError(
                f"{self.path} is partitioned or has mixed-case names; copy it"
            )
        schema = df.toDF(*map(str.lower, df.columns)).schema
        TableState(self, 0, schema).append([])
        return self

    def overwrite(self, df: DataFrame) -> TableState:
        """Overwrite the table with ``df``, creating it if needed. Resets the table properties."""
        return replace(
            self.state_or_empty(df.schema), notes=_create_properties()
        ).replace_all(df)

    def _unborn(self, schema: StructType | str) -> TableState:
        if Folder(self.spark, self.path).last_name("[!_.]*") and not self.exists():
            raise TableSyncError(f"{self.path} holds other files")
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return TableState(self, 0, schema)


@dataclass(frozen=True)
class TableState:
    """A table's metadata at the version a job read, used as the base for that job's write.

    ``notes`` holds table properties: small values committed with the rows and carried forward by
    later writes, such as a stream's progress. ``added`` lists the files added by the latest commit.
    """

    table: Table
    version: int
    schema: StructType
    folders: PartitionSpec | None = None
    notes: Mapping[str, object] = field(default_factory=_create_properties)
    added: Collection[str] = ()

    @classmethod
    def after(cls, table: Table, commit: Write) -> TableState:
        partition_spec = PartitionSpec(**commit.folders) if commit.folders else None
        schema = StructType.fromJson(commit.schema)
        return cls(
            table,
            commit.version,
            schema,
            partition_spec,
            commit.notes,
            set(commit.added),
        )

    def read(
        self,
        files: Collection[str] | None = None,
        window: TimeWindow | None = None,
        short_lived: bool = True,
    ) -> DataFrame:
        """Read the given files or partitions, by default all. Columns missing from a file are null.

        With ``short_lived=False``, short-lived files are skipped, so changes to them do not affect
        the read. It then raises ``WriteConflict`` if other files may have been swapped mid-listing.
        """
        spark, root = self.table.spark, self.table.path
        paths = (
            [root] if files is None else [f"{root}/{name}" for name in sorted(files)]
        )
        if not (paths and self.version):
            return spark.range(0).select().to(self.schema.toNullable()).limit(0)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        if not short_lived:
            reader = reader.option("pathGlobFilter", f"[!{SHORT_LIVED}]*")
        paths = list(map(without_globbing, paths))
        if window and StructField(window.column, TimestampNTZType()) in self.schema:
            df = window.scan(spark, reader, paths)
        else:
            df = reader.parquet(*paths)
        newer_commits = takewhile(
            bool, map(self.table.log.read, count(self.version + 1))
        )
        if not short_lived and any(
            commit.swaps_lasting_files for commit in newer_commits
        ):
            raise WriteConflict(f"{root} has changed while it was listed")
        return df

    def short_lived_rows(self) -> DataFrame:
        reader = self.table.spark.read.schema(self.schema).option(
            "ignoreMissingFiles", True
        )
        reader = reader.option("pathGlobFilter", f"{SHORT_LIVED}part-*")
        return reader.parquet(without_globbing(self.table.path))

    def located(
        self, files: Collection[str] | None = None, short_lived: bool = True
    ) -> DataFrame:
        """Like ``read``, but add each row's source file as the ``FILE`` column; see ``files_of``."""
        has_files = self.version and (files is None or files)
        file_path = col("_metadata.file_path") if has_files else lit("")
        return self.read(files, short_lived=short_lived).withColumn(FILE, file_path)

    def all_files(self) -> set[str]:
        return self.names_of(self.read().inputFiles())

    def files_of(self, df: DataFrame) -> set[str]:
        """Return the source files of rows read with ``located``. Only file names are collected."""
        return self.names_of(row[FILE] for row in df.select(FILE).distinct().collect())

    def names_of(self, uris: Iterable[str]) -> set[str]:
        """Convert values of the ``FILE`` column to paths relative to the table root."""
        root = Folder(self.table.spark, self.table.path).qualified() + "/"
        paths = set(map(plain_path, uris))
        if external_paths := [path for path in paths if not path.startswith(root)]:
            raise TableSyncError(
                f"Spark has read {external_paths[0]}, which is not part of {root}"
            )
        return {path.removeprefix(root) for path in paths}

    def existing(self, names: Iterable[str]) -> set[str]:
        return set(filter(Folder(self.table.spark, self.table.path).exists, names))

    def writes(self) -> Iterator[Write]:
        """Iterate over the retained commit history up to this version, newest first."""
        return takewhile(bool, map(self.table.log.read, range(self.version, 0, -1)))

    def widened(self, columns: Iterable[StructField]) -> TableState:
        """Return this state with any missing ``columns`` added to its schema; they read as null."""
        new_columns = [
            column for column in columns if column.name not in self.schema.names
        ]
        return replace(self, schema=StructType([*self.schema, *new_columns]))

    def has_applied(self, source_id: str, offset: int) -> bool:
        return self.notes.get(source_id, -1) >= offset

    def append(self, rows: Rows, properties: Mapping | None = None) -> TableState:
        return self.rewrite((), rows, properties)

    def replace_all(
        self,
        df: DataFrame,
        properties: Mapping | None = None,
        label: Mapping | None = None,
    ) -> TableState:
        return replace(self, schema=df.schema).rewrite(
            self.all_files(), df, properties, label
        )

    def truncate(self) -> TableState:
        """Remove all rows and reset the table properties."""
        return replace(self, notes=_create_properties()).rewrite(self.all_files(), [])

    def rewrite(
        self,
        files: Collection[str],
        rows: Rows,
        properties: Mapping | None = None,
        label: Mapping | None = None,
        *,
        short_lived: bool = False,
        self_contained: bool = False,
    ) -> TableState:
        """Atomically replace ``files`` with ``rows``, which may add new columns.

        Raises ``WriteConflict`` if the table has changed since this state. A ``self_contained``
        write depends on no other rows, so it conflicts only if its files have been removed or the
        schema or partitioning has changed.
        """
        schema = rows.schema if isinstance(rows, DataFrame) else self.schema
        require_columns(self.schema, schema)
        log = self.table.log
        staging = log.new_staging()
        try:
            staged_files = self._stage(rows, schema, staging, short_lived)
        except Exception:
            staging.discard()
            raise
        marker = (
            self._stage_marker(staging) if len(files) + len(staged_files) > 1 else None
        )

        state = self
        properties = {
            **(properties or {}),
            **({_HAS_SHORT_LIVED: True} if short_lived else {}),
        }
        while True:
            commit = Write(
                version=state.version + 1,
                schema=schema.toNullable().jsonValue(),
                folders=self.folders and asdict(self.folders),
                notes={**state.notes, **properties},
                label=label or {},
                staging=staging.name,
                staged=staged_files,
                removed=sorted(files),
                marker=marker,
            )
            if log.decide(commit):
                break
            state = self.table.state()
            is_compatible = (state.schema, state.folders) == (self.schema, self.folders)
            if not (
                self_contained and is_compatible and state.existing(files) == set(files)
            ):
                staging.discard()
                raise WriteConflict(
                    f"Another writer has changed {self.table.path} meanwhile"
                )
        log.carry_out(commit)
        staging.discard()
        return TableState.after(self.table, commit)

    def _stage(
        self, rows: Rows, schema: StructType, staging: ManagedFolder, short_lived: bool
    ) -> dict[str, int]:
        if isinstance(rows, DataFrame):
            (self.folders.writer(rows) if self.folders else rows.write).parquet(
                staging.path
            )
            return staging.data_files()
        content = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable())), content
        )
        content = content.getvalue().to_pybytes()
        name = f"{SHORT_LIVED if short_lived else ''}part-{uuid4().hex}.parquet"
        name = f"{self.folders.named(None)}/{name}" if self.folders else name
        staging.write(name, content)
        return {name: len(content)}

    def _stage_marker(self, staging: ManagedFolder) -> str:
        file = f"{SHORT_LIVED}{_WRITE_MARKER}-{uuid4().hex}.parquet"
        marker = self.folders.named(file) if self.folders else file
        staging.write(
            f"{marker}/{file}" if self.folders else file, b"Read the table again.\n"
        )
        return marker


def is_concurrent_write_error(error: Exception) -> bool:
    """Return whether ``error`` is of a kind caused by a concurrent write to the table."""
    patterns = ("FILE_NOT_EXIST", "PATH_NOT_FOUND", _WRITE_MARKER)
    return isinstance(error, WriteConflict) or any(
        pattern in str(error) for pattern in patterns
    )


def compute_net_file_changes(
    commits: Sequence[Write],
) -> tuple[set[str], dict[str, int]]:
    """Return the net retired and added files across the latest commits, given newest first."""
    retired_files, added_files = set(), {}
    for commit in reversed(commits):
        for name in commit.removed:
            if added_files.pop(name, None) is None:
                retired_files.add(commit.retired(name))
        added_files |= commit.added
    return retired_files, added_files
