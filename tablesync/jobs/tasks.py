"""The sync task table, which stores each table's schedule, owner and suspension state."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql.functions import col

from tablesync.jobs.editing import replace_keys
from tablesync.schemas import STARTED, SUSPENDED, SYNC_TASKS
from tablesync.sources.typed import create_single_row
from tablesync.sources.table import Table


@dataclass(frozen=True)
class Task:
    """A row of the task table. Tasks without ``schedule_minutes`` use an external scheduler."""

    table_name: str
    schedule_minutes: int | None = 1
    task_state: str = STARTED
    owner_team: str | None = None

    @property
    def is_suspended(self) -> bool:
        return self.task_state == SUSPENDED


def read_task(tasks: Table, table_name: str) -> Task:
    """Return the stored task for a table, or a default task if there is none."""
    row = tasks.exists() and tasks.read().where(col("table_name") == table_name).first()
    return Task(**row.asDict()) if row else Task(table_name)


def alter_task(tasks: Table, table_name: str, **changes: object) -> Task:
    """Upsert a table's task with the given field changes, creating the task table if needed."""
    state = tasks.state_or_empty(SYNC_TASKS.ddl)
    task = replace(read_task(tasks, table_name), **changes)
    task_df = create_single_row(tasks.spark, asdict(task), SYNC_TASKS)
    replace_keys(state, task_df.select("table_name"), task_df)
    return task
