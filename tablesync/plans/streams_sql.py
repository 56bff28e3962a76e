"""Batch SQL equivalents of the final ``streams`` results, computed over the full input."""

from tablesync.plans.loading_sql import PARSED_REQUESTS
from tablesync.plans.monitoring_sql import build_daily_stats_sql
from tablesync.plans.shared_sql import NO_WATERMARK, RUN_COLUMNS, RUN_LOG_SYNCS, WRITES

LATEST_STAMPED_WRITES_SQL = f"""
SELECT {RUN_COLUMNS} FROM run_log_changes WHERE last_update_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pipeline_run_id ORDER BY last_update_date DESC, change_id DESC)
"""

SYNC_STREAM_SQL = f"""
WITH winners AS ({LATEST_STAMPED_WRITES_SQL})
SELECT r.* FROM run_log_replica r LEFT JOIN winners w ON w.pipeline_run_id = r.pipeline_run_id
WHERE w.pipeline_run_id IS NULL OR r.last_update_date > w.last_update_date
UNION ALL
SELECT w.* FROM winners w LEFT JOIN run_log_replica r ON w.pipeline_run_id = r.pipeline_run_id
WHERE r.last_update_date IS NULL OR r.last_update_date <= w.last_update_date
"""

STREAM_LOAD_INSERTS_SQL = f"""
SELECT request_id, {RUN_COLUMNS} FROM {PARSED_REQUESTS} WHERE reason IS NULL
"""

STREAM_FAILURE_ALERTS_SQL = """
SELECT sync_run_id, table_name, written_at AS failed_at,
    coalesce(owner_team, 'unassigned') AS owner_team,
    concat('Sync failed. Run ID: ', sync_run_id, '. Error: ', error_message) AS message
FROM sync_journal LEFT JOIN sync_tasks USING (table_name)
WHERE sync_status = 'FAILED'
QUALIFY row_number() OVER (PARTITION BY sync_run_id ORDER BY entry_id) = 1
"""

STREAM_FAILURE_BURSTS_SQL = """
WITH failures AS (
    SELECT table_name, sync_run_id, sync_start_timestamp AS started,
        (started < lag(started) OVER in_order + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM sync_control WHERE sync_status = 'FAILED' AND started IS NOT NULL
    WINDOW in_order AS (PARTITION BY table_name ORDER BY sync_start_timestamp, sync_run_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY table_name ORDER BY started) AS incident
    FROM failures)
SELECT table_name, min(started) AS first_failure, max(started) AS last_failure,
    count(*) AS failures, min(sync_run_id) AS first_run_id
FROM numbered GROUP BY table_name, incident
"""

STREAM_DAILY_STATS_SQL = build_daily_stats_sql(leading_columns="table_name,")

STREAM_OVERDUE_RUNS_SQL = """
WITH attempts AS (
    SELECT sync_run_id, table_name, written_at AS opened_at,
        (SELECT min(c.written_at) FROM sync_journal c
            WHERE c.sync_run_id = o.sync_run_id AND c.sync_status IN ('SUCCESS', 'FAILED'))
            AS closed_at
    FROM sync_journal o WHERE sync_status = 'RUNNING'
    QUALIFY row_number() OVER (PARTITION BY sync_run_id ORDER BY entry_id) = 1)
SELECT *, if(closed_at IS NULL, 'unclosed', 'slow') AS finding
FROM attempts WHERE closed_at IS NULL OR closed_at > opened_at + INTERVAL 60 SECOND
"""

STREAM_CHANGE_VOLUME_SQL = f"""
SELECT date_trunc('hour', committed_at) AS hour_start, domain_id, count(*) AS writes,
    count(DISTINCT pipeline_run_id) AS changed_runs,
    count(*) - count(last_update_date) AS null_stamps, max(last_update_date) AS latest_stamp
FROM {WRITES} GROUP BY ALL
"""

STREAM_LATE_STAMPS_SQL = f"""
WITH reached AS (
    SELECT DISTINCT sync_start_timestamp AS started,
        max(watermark_to) OVER (ORDER BY sync_start_timestamp) AS furthest
    FROM {RUN_LOG_SYNCS} WHERE started IS NOT NULL)
SELECT change_id, pipeline_run_id, committed_at, last_update_date,
    coalesce(furthest, {NO_WATERMARK}) AS watermark,
    CASE WHEN last_update_date IS NULL THEN 'null_stamp'
        WHEN last_update_date = watermark THEN 'tie' ELSE 'late' END AS cause
FROM {WRITES} w ASOF LEFT JOIN reached ON w.committed_at > reached.started
WHERE (last_update_date > watermark) IS NOT TRUE
"""

SYNC_STREAM_DELETES_SQL = f"""
WITH latest AS (
    SELECT * FROM run_log_events WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY 1 = row_number() OVER (PARTITION BY pipeline_run_id ORDER BY event_id DESC)),
never_deleted AS (
    SELECT pipeline_run_id FROM run_log_replica
    ANTI JOIN (FROM run_log_events WHERE operation = 'DELETE') USING (pipeline_run_id))
SELECT r.* FROM run_log_replica r ANTI JOIN latest USING (pipeline_run_id)
UNION ALL
SELECT {RUN_COLUMNS} FROM latest LEFT JOIN never_deleted USING (pipeline_run_id)
WHERE operation <> 'DELETE'
"""
