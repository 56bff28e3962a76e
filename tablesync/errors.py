"""Exceptions raised by tablesync jobs."""


class TableSyncError(Exception):
    """Base class for all tablesync errors."""


class SchemaMismatch(TableSyncError):
    """A required column is missing or has an unexpected type."""


class ConstraintViolation(TableSyncError):
    """Rows violate the table's key, not-null or length constraints."""


class WriteConflict(TableSyncError):
    """A concurrent writer committed first, so this write was not committed."""
