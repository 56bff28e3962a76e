"""Incremental table replication with an audit trail, on PySpark."""

from tablesync.errors import (
    ConstraintViolation,
    SchemaMismatch,
    TableSyncError,
    WriteConflict,
)
from tablesync.jobs.control import ControlTable, SyncRun, init_control
from tablesync.jobs.sync import TablePair, sync_once
from tablesync.sources.table import Table
from tablesync.spec import Field, Generated, TableSpec

__all__ = [
    "ConstraintViolation",
    "ControlTable",
    "Field",
    "Generated",
    "SchemaMismatch",
    "SyncRun",
    "Table",
    "TablePair",
    "TableSpec",
    "TableSyncError",
    "WriteConflict",
    "init_control",
    "sync_once",
]
