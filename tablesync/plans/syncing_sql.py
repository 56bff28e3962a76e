"""SQL equivalents of the ``syncing`` plans."""

from tablesync.plans.shared_sql import (
    CHANGES,
    NEXT_RUN_ID,
    NEXT_SYNC_METRICS,
    NO_WATERMARK,
    NOW,
    SUCCESS_MESSAGE,
    WATERMARK,
    changes_after,
    counters,
    build_upsert_sql,
    watermark_of,
)

SYNC_ONCE_SQL = build_upsert_sql(CHANGES)

SYNC_WITH_LOOKBACK_SQL = build_upsert_sql(
    changes_after(f"{WATERMARK} - INTERVAL 6 HOUR")
)

SYNC_UP_TO_NOW_SQL = build_upsert_sql(
    f"(SELECT * FROM {CHANGES} WHERE last_update_date <= {NOW})"
)

SYNC_WITH_DELETES_SQL = f"""
SELECT *,
    coalesce(pipeline_run_id <> 0, false)
        AND pipeline_run_id NOT IN (SELECT pipeline_run_id FROM run_log) AS is_deleted
FROM ({SYNC_ONCE_SQL})
"""

SYNC_SCHEMA_EVOLUTION_SQL = f"""
WITH changes AS (SELECT * FROM run_steps WHERE modified_at > {watermark_of("run_steps")})
SELECT * FROM changes
UNION ALL
SELECT r.*, s.worker_nm
FROM run_steps_replica r
ANTI JOIN changes USING (pipeline_run_id, step_no)
LEFT JOIN run_steps s USING (pipeline_run_id, step_no)
"""

CONTROL_RESET_FULL_SYNC_SQL = build_upsert_sql(changes_after(NO_WATERMARK))

AUDIT_TRAIL_WITHOUT_CLOCK_TIMES_SQL = f"""
WITH attempts AS (
    SELECT {NEXT_RUN_ID} AS sync_run_id, * FROM {NEXT_SYNC_METRICS}
    UNION ALL
    SELECT {NEXT_RUN_ID} + 1, watermark_to, watermark_to, 0, 0, 0 FROM {NEXT_SYNC_METRICS})
SELECT sync_run_id, 'run_log' AS table_name, * EXCLUDE (sync_run_id), 'SUCCESS' AS sync_status,
    NULL::VARCHAR AS error_message, {SUCCESS_MESSAGE} AS message
FROM attempts
"""

_NEXT_STEPS_SYNC = counters(
    "run_steps",
    "run_steps_replica",
    watermark_of("run_steps"),
    keys="pipeline_run_id, step_no",
    stamp="modified_at",
)

SYNC_MANY_TABLES_SQL = f"""
SELECT 'run_log' AS table_name, *, 'SUCCESS' AS sync_status,
    (SELECT count(*) FROM run_log_replica) + rows_inserted AS replica_rows
FROM {NEXT_SYNC_METRICS}
UNION ALL
SELECT 'run_steps', *, 'SUCCESS', (SELECT count(*) FROM run_steps_replica) + rows_inserted
FROM {_NEXT_STEPS_SYNC}
"""

SYNC_IN_BATCHES_SQL = f"""
WITH numbered AS (
    SELECT last_update_date,
        ceil(4 * count(*) OVER (ORDER BY last_update_date) / count(*) OVER ())::INT AS batch_no,
        (SELECT count(*) FROM run_log_replica r WHERE r.pipeline_run_id = c.pipeline_run_id) AS n
    FROM {CHANGES} c)
SELECT batch_no,
    coalesce(lag(max(last_update_date)) OVER (ORDER BY batch_no), {WATERMARK}) AS watermark_from,
    max(last_update_date) AS watermark_to,
    count(*) FILTER (n = 0) AS rows_inserted,
    count(*) FILTER (n > 0) AS rows_updated,
    sum(greatest(n, 1))::BIGINT AS rows_processed
FROM numbered GROUP BY batch_no
"""

SYNC_CONCURRENT_CALLS_SQL = f"""
SELECT 2::BIGINT AS new_run_ids, 0::BIGINT AS still_running, * EXCLUDE (watermark_from),
    (SELECT count(*) FROM run_log_replica) + rows_inserted AS replica_rows
FROM {NEXT_SYNC_METRICS}
"""

SYNC_PARTITIONED_REPLICA_SQL = f"""
SELECT pipeline_start_dt::DATE AS start_date,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(c.pipeline_run_id) > 0 AS rewritten
FROM (
    SELECT *, false AS is_after FROM run_log_replica
    UNION ALL
    SELECT *, true FROM ({SYNC_ONCE_SQL})) r
LEFT JOIN (SELECT pipeline_run_id FROM {CHANGES}) c ON c.pipeline_run_id = r.pipeline_run_id
GROUP BY start_date
"""

SYNC_REFRESH_SUMMARY_SQL = f"""
SELECT pipeline_start_dt::DATE AS start_date, domain_id, pipeline_run_status,
    count(*) AS n_rows, count(pipeline_end_dt) AS n_ended, max(last_update_date) AS latest_change
FROM ({SYNC_ONCE_SQL}) GROUP BY ALL
"""

PUBLISH_SQL_TABLES_SQL = f"""
WITH stages(stage) AS (VALUES ('before'), ('running'), ('after')),
tables(table_name) AS (VALUES ('run_log'), ('run_log_replica'), ('sync_control')),
seen(stage, table_name, id, stamp) AS (
    SELECT stage, 'run_log', pipeline_run_id, last_update_date FROM stages, run_log
    UNION ALL
    SELECT stage, 'run_log_replica', pipeline_run_id, last_update_date
    FROM stages, run_log_replica WHERE stage <> 'after'
    UNION ALL
    SELECT 'after', 'run_log_replica', pipeline_run_id, last_update_date FROM ({SYNC_ONCE_SQL})
    UNION ALL
    SELECT stage, 'sync_control', sync_run_id, watermark_to FROM stages, sync_control
    UNION ALL
    SELECT stage, 'sync_control', {NEXT_RUN_ID}, if(stage = 'after', watermark_to, NULL)
    FROM stages, {NEXT_SYNC_METRICS} WHERE stage <> 'before')
SELECT stage, table_name, count(seen.stage) AS n_rows, count(DISTINCT id) AS n_keys,
    max(stamp) AS latest_stamp, count(*) FILTER (stamp > {WATERMARK}) AS newer_rows
FROM stages CROSS JOIN tables LEFT JOIN seen USING (stage, table_name)
GROUP BY stage, table_name
"""
