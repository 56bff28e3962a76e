"""A read-only set of tables with an isolated scratch workspace for the jobs that use it."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from tablesync.functions.wallclock import utc_now
from tablesync.jobs.arranging import copy_into
from tablesync.jobs.control import ControlTable
from tablesync.jobs.sync import TablePair
from tablesync.operators.capture import get_last_watermark
from tablesync.schemas import RUN_LOG, RUN_LOG_REPLICA, SYNC_CONTROL
from tablesync.sources.feeds import replay_table
from tablesync.sources.scratch import Scratch
from tablesync.sources.table_set import TableSet
from tablesync.sources.table import Table
from tablesync.spec import TableSpec
from tablesync.streaming.sinks import StreamOptions

# Default reference time ("now") for plans.
EXPORT_TIME = datetime(2024, 3, 18)


class Dataset(TableSet):
    @cached_property
    def workspace(self) -> str:
        return Scratch(self.spark).until_exit().path

    def watermark(self, spec: TableSpec = RUN_LOG) -> datetime:
        return get_last_watermark(self.read(SYNC_CONTROL), spec.name)

    def new_table(self, name: str) -> Table:
        """Return a handle to a new table in the workspace without creating it."""
        return Table(self.spark, f"{self.workspace}/{name}")

    def writable(self, spec: TableSpec) -> Table:
        """Return a writable copy of a table, laid out for merges if it is a source or replica."""
        keys = spec.keys if spec.stamp else ()
        return copy_into(self.new_table(spec.name), self.scan(spec.name), keys)

    def control(self, clock: Callable[[], datetime] = utc_now) -> ControlTable:
        return ControlTable(self.writable(SYNC_CONTROL), clock)

    def pair(
        self,
        source: TableSpec = RUN_LOG,
        replica: TableSpec = RUN_LOG_REPLICA,
        **options: object,
    ) -> TablePair:
        """Pair the stored source table with a writable copy of its replica."""
        return TablePair(
            source, self.find(source.name), self.writable(replica), **options
        )

    def stream(self, spec: TableSpec, num_batches: int = 3) -> DataFrame:
        return replay_table(
            self, spec, num_batches, spool=f"{self.workspace}/spool/{spec.name}"
        )

    @property
    def catch_up(self) -> StreamOptions:
        """Options for a stream that processes all available input and then stops."""
        return StreamOptions(f"{self.workspace}/stream-progress", interval=None)
