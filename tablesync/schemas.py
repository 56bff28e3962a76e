"""Built-in table schemas and control table constants."""

from dataclasses import replace
from datetime import datetime

from tablesync.spec import Field, Generated, TableSpec

# Sync attempt statuses.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
ROLLED_BACK = "ROLLED_BACK"

# The watermark of a table that has never been synced.
INITIAL_WATERMARK = datetime(1900, 1, 1)

COUNTERS = ("rows_inserted", "rows_updated", "rows_processed")

# Metadata columns that the library may add to a replica, with their defaults for newly synced
# rows. They are never required in a source table or written to one during a restore.
IS_DELETED = "is_deleted"
METADATA_FIELDS = (
    Field(IS_DELETED, "boolean", default=False),
    Field("change_id", "bigint"),
)

# Operation types in a CDC event feed.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# The run log's columns in table order, with their length limits and defaults.
RUN_LOG = TableSpec(
    name="run_log",
    fields=(
        Field("pipeline_run_id", "bigint", required=True),
        Field("pipeline_id", "bigint", required=True),
        Field("domain_id", "bigint", required=True),
        Field("provider_source_id", "bigint", required=True),
        Field("orchestration_pipeline_nm", "string", max_length=250),
        Field("orchestration_pipeline_run_cd", "string", max_length=250),
        Field("pipeline_start_dt", "timestamp_ntz"),
        Field("pipeline_end_dt", "timestamp_ntz"),
        Field("pipeline_run_status", "string", max_length=80),
        Field(
            "last_updated_by", "string", max_length=100, default=Generated.CURRENT_USER
        ),
        Field("last_update_date", "timestamp_ntz", default=Generated.CURRENT_TIME),
        Field("version_nm", "string", max_length=250),
        Field("pipeline_exception_desc", "string", max_length=16777216),
        Field("parent_orchestration_pipeline_nm", "string", max_length=250),
        Field("parent_orchestration_pipeline_run_cd", "string", max_length=250),
        Field("adopter_id", "bigint"),
        Field("calendar_fl", "string", max_length=1),
        Field("calendar_code", "string", max_length=100),
        Field("calendar_business_day_tag", "string", max_length=100),
        Field("schedule_timezone", "string", max_length=100),
        Field("timezone_offset", "string", max_length=10),
    ),
    keys=("pipeline_run_id",),
    stamp="last_update_date",
    placeholder_key=0,
)
RUN_LOG_REPLICA = replace(RUN_LOG, name="run_log_replica")
RUN_LOG_LEGACY = replace(RUN_LOG, name="run_log_legacy")

RUN_STEPS = TableSpec(
    name="run_steps",
    fields=(
        Field("pipeline_run_id", "bigint", required=True),
        Field("step_no", "int", required=True),
        Field("step_nm", "string"),
        Field("step_status", "string"),
        Field("rows_written", "bigint"),
        Field("modified_at", "timestamp_ntz"),
    ),
    keys=("pipeline_run_id", "step_no"),
    stamp="modified_at",
)
RUN_STEPS_REPLICA = replace(RUN_STEPS, name="run_steps_replica")

# The control table's columns in table order: one row per sync attempt, across all tables.
SYNC_CONTROL = TableSpec(
    name="sync_control",
    fields=(
        Field("sync_run_id", "bigint", required=True),
        Field("table_name", "string", required=True, max_length=250),
        Field("sync_start_timestamp", "timestamp_ntz", default=Generated.CURRENT_TIME),
        Field("sync_end_timestamp", "timestamp_ntz"),
        Field("watermark_from", "timestamp_ntz"),
        Field("watermark_to", "timestamp_ntz"),
        Field("rows_inserted", "bigint", default=0),
        Field("rows_updated", "bigint", default=0),
        Field("rows_processed", "bigint", default=0),
        Field("sync_status", "string", max_length=20, default=RUNNING),
        Field("error_message", "string", max_length=16777216),
    ),
    keys=("sync_run_id",),
)

# Sync attempt start and end events that have yet to be applied to the control table.
SYNC_JOURNAL = TableSpec(
    name="sync_journal",
    fields=(
        Field("entry_id", "bigint", required=True),
        Field("sync_run_id", "bigint", required=True),
        Field("table_name", "string", required=True),
        Field("written_at", "timestamp_ntz", required=True),
        Field("sync_status", "string", required=True),
        Field("watermark_from", "timestamp_ntz"),
        Field("watermark_to", "timestamp_ntz"),
        Field("rows_inserted", "bigint"),
        Field("rows_updated", "bigint"),
        Field("rows_processed", "bigint"),
        Field("error_message", "string"),
    ),
    keys=("entry_id",),
)

# One row per scheduled sync; its state is STARTED or SUSPENDED.
SYNC_TASKS = TableSpec(
    name="sync_tasks",
    fields=(
        Field("table_name", "string", required=True),
        Field("schedule_minutes", "int"),
        Field("task_state", "string", required=True),
        Field("owner_team", "string"),
    ),
    keys=("table_name",),
)
STARTED = "started"
SUSPENDED = "suspended"

# Raw insert requests, each with a JSON payload. A request may be delivered more than once.
INSERT_REQUESTS = TableSpec(
    name="run_log_inserts",
    fields=(
        Field("request_id", "bigint", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("submitted_by", "string", required=True),
        Field("payload", "string"),
    ),
    keys=("request_id",),
)


def change_feed_of(spec: TableSpec) -> TableSpec:
    """Build a table's change feed spec: one full after-image per write, delivered at least once.

    A higher ``change_id`` means a later write; ``committed_at`` comes from the database clock.
    """
    envelope = (
        Field("change_id", "bigint", required=True),
        Field("committed_at", "timestamp_ntz", required=True),
    )
    return TableSpec(
        f"{spec.name}_changes", envelope + spec.fields, ("change_id",), spec.stamp
    )


def event_feed_of(spec: TableSpec) -> TableSpec:
    """Build a CDC feed spec that includes deletes. A higher ``event_id`` means a later event."""
    envelope = (
        Field("event_id", "bigint", required=True),
        Field("committed_at", "timestamp_ntz", required=True),
        Field("operation", "string"),
    )
    return TableSpec(
        f"{spec.name}_events", envelope + spec.fields, ("event_id",), spec.stamp
    )


RUN_LOG_CHANGES = change_feed_of(RUN_LOG)
RUN_LOG_EVENTS = event_feed_of(RUN_LOG)
