"""SQL equivalents of the ``monitoring`` plans."""

from string import ascii_lowercase, ascii_uppercase

from tablesync.plans.shared_sql import (
    CHANGES,
    NO_WATERMARK,
    NOW,
    RUN_LOG_SYNCS,
    SUCCESS_MESSAGE,
)

RUN_HISTORY_SQL = "SELECT * FROM sync_control ORDER BY sync_run_id DESC"

RECENT_RUNS_SQL = f"{RUN_HISTORY_SQL} LIMIT 20"

RUNS_SINCE_SQL = f"""
SELECT * FROM sync_control WHERE sync_start_timestamp > {NOW} - INTERVAL 24 HOUR
ORDER BY sync_run_id DESC
"""

FAILED_RUNS_SQL = """
SELECT * FROM sync_control WHERE sync_status = 'FAILED' ORDER BY sync_run_id DESC
"""

FAILURE_MESSAGES_SQL = f"SELECT sync_run_id, error_message FROM ({FAILED_RUNS_SQL})"

RUN_SUMMARY_SQL = f"""
SELECT sync_run_id,
    if(sync_status = 'SUCCESS', {SUCCESS_MESSAGE},
        'Sync failed. Run ID: ' || sync_run_id || '. Error: ' || error_message) AS message
FROM sync_control WHERE sync_status IN ('SUCCESS', 'FAILED')
"""


def build_daily_stats_sql(leading_columns: str = "") -> str:
    return f"""
    SELECT {leading_columns} sync_start_timestamp::DATE AS sync_date,
        count(*) AS total_runs,
        count(*) FILTER (sync_status = 'SUCCESS') AS success_count,
        count(*) FILTER (sync_status = 'FAILED') AS failed_count,
        sum(rows_inserted)::BIGINT AS total_inserted,
        sum(rows_updated)::BIGINT AS total_updated,
        avg(floor(epoch(sync_end_timestamp)) - floor(epoch(sync_start_timestamp)))
            AS avg_duration_sec
    FROM sync_control WHERE sync_status IN ('SUCCESS', 'FAILED') GROUP BY ALL"""


DAILY_STATS_SQL = f"{build_daily_stats_sql()} ORDER BY sync_date DESC NULLS LAST"

SOURCE_FRESHNESS_SQL = "SELECT max(last_update_date) AS latest_change FROM run_log"

CURRENT_WATERMARK_SQL = """
SELECT max(watermark_to) AS current_watermark FROM sync_control WHERE sync_status = 'SUCCESS'
"""

PENDING_BACKLOG_SQL = f"""
SELECT count(*) AS pending_rows FROM run_log
WHERE last_update_date > coalesce(({CURRENT_WATERMARK_SQL}), {NO_WATERMARK})
"""

SYNC_DIAGNOSIS_SQL = f"""
SELECT ({SOURCE_FRESHNESS_SQL}) AS latest_change,
    ({CURRENT_WATERMARK_SQL}) AS current_watermark,
    ({PENDING_BACKLOG_SQL}) AS pending_rows,
    (SELECT max(watermark_to) FROM {RUN_LOG_SYNCS}) AS table_watermark,
    (SELECT count(*) FROM {CHANGES}) AS table_pending_rows
"""

ERROR_SIGNATURES_SQL = rf"""
WITH masked AS (
    SELECT *,
        split_part(split_part(coalesce(error_message, ''), chr(10), 1), chr(13), 1) AS headline,
        regexp_replace(headline, '''.*?''', '?', 'g') AS nameless,
        regexp_replace(nameless, '[0-9]+', '#', 'g') AS general,
        translate(general, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered
    FROM sync_control WHERE sync_status = 'FAILED')
SELECT trim(regexp_replace(lowered, '[ \t]+', ' ', 'g'), ' ') AS signature,
    count(*) AS failures, count(DISTINCT table_name) AS n_tables,
    min(sync_start_timestamp) AS first_seen, max(sync_start_timestamp) AS last_seen,
    min(sync_run_id) AS example_run_id
FROM masked GROUP BY ALL
"""

SYNC_HEALTH_SQL = f"""
WITH marked AS (
    SELECT *, max(sync_run_id) FILTER (sync_status = 'SUCCESS') OVER (PARTITION BY table_name)
        AS last_success_id
    FROM sync_control)
SELECT table_name, task_state, owner_team,
    count(sync_run_id) AS attempts,
    first(sync_status ORDER BY sync_run_id DESC) AS last_status,
    max(sync_end_timestamp) FILTER (sync_status = 'SUCCESS') AS last_success_at,
    max(watermark_to) FILTER (sync_status = 'SUCCESS') AS watermark,
    count(*) FILTER (sync_status = 'FAILED' AND coalesce(sync_run_id > last_success_id, true))
        AS failures_since,
    date_diff('second', date_trunc('second', watermark), {NOW}) AS watermark_age_sec
FROM marked FULL JOIN sync_tasks USING (table_name)
GROUP BY table_name, task_state, owner_team
"""
