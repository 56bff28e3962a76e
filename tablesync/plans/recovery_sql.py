"""SQL equivalents of the ``recovery`` plans."""

from tablesync.plans.shared_sql import (
    CHANGES,
    SOURCE_WITH_REPLICA_STATUS,
    RUN_COLUMN_NAMES,
    RUN_COLUMNS,
    WATERMARK,
    build_valid_rows_sql,
    build_upsert_sql,
)

_IS_LATEST_WRITE = (
    "row_number() OVER (PARTITION BY pipeline_run_id ORDER BY change_id DESC) = 1"
)

RESTORE_AFTER_FAILOVER_SQL = build_valid_rows_sql("run_log_replica")

RESTORE_AND_ROLL_FORWARD_SQL = f"""
WITH replayed AS (
    SELECT {RUN_COLUMNS}, 'feed' AS origin FROM run_log_changes
    WHERE committed_at > {WATERMARK} QUALIFY {_IS_LATEST_WRITE}),
chosen AS (
    SELECT * FROM replayed
    UNION ALL
    SELECT *, 'replica' FROM run_log_replica ANTI JOIN replayed USING (pipeline_run_id))
{build_valid_rows_sql("chosen")}
"""

RESTORE_POINT_IN_TIME_SQL = f"""
SELECT {RUN_COLUMNS} FROM run_log_changes
WHERE committed_at <= TIMESTAMP '2024-02-29 22:00:00' QUALIFY {_IS_LATEST_WRITE}
"""

_DEDUP_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["last_update_date", *RUN_COLUMN_NAMES]
)

REPLICA_DEDUPLICATE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY pipeline_run_id) AS copies
FROM run_log_replica WHERE pipeline_run_id <> 0
QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY {_DEDUP_ORDER}) = 1
"""

REPLICA_REPAIR_SQL = f"""
SELECT {RUN_COLUMNS},
    CASE WHEN copies = 0 THEN 'inserted' WHEN copies > 1 THEN 'collapsed'
        WHEN equal_copies = 0 THEN 'updated' ELSE 'none' END AS repair
FROM {SOURCE_WITH_REPLICA_STATUS}
UNION ALL
SELECT *, 'kept' FROM run_log_replica ANTI JOIN run_log USING (pipeline_run_id)
"""

_IN_FIRST_SYNC = "last_update_date < TIMESTAMP '2024-03-15'"

REPLICA_ROLLBACK_SQL = f"""
WITH kept AS (SELECT * FROM {CHANGES} WHERE {_IN_FIRST_SYNC}),
undone AS (SELECT pipeline_run_id FROM {CHANGES} WHERE NOT {_IN_FIRST_SYNC})
SELECT *, coalesce(pipeline_run_id IN (FROM undone), false) AS restored,
    (SELECT coalesce(max(last_update_date), {WATERMARK}) FROM kept) AS watermark
FROM ({build_upsert_sql("kept")})
"""
