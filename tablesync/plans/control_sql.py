"""SQL equivalents of the ``control`` plans."""

from tablesync.plans.shared_sql import (
    NEXT_RUN_ID,
    NEXT_SYNC_METRICS,
    NO_WATERMARK,
    NOW,
    WATERMARK,
    counters,
    watermark_of,
)

INIT_CONTROL_SQL = f"""
SELECT 1::BIGINT AS sync_run_id, 'run_log' AS table_name, {NOW} AS sync_start_timestamp,
    {NOW} AS sync_end_timestamp, *, 'SUCCESS' AS sync_status, NULL::VARCHAR AS error_message
FROM {counters("run_log", "run_log_replica", NO_WATERMARK)}
"""

OPEN_RUN_SQL = f"""
SELECT * FROM sync_control
UNION ALL
SELECT {NEXT_RUN_ID}, 'run_log', {NOW}, NULL, {WATERMARK}, NULL, 0, 0, 0, 'RUNNING', NULL
"""

CLOSE_RUN_SUCCESS_SQL = f"""
SELECT * FROM sync_control
UNION ALL
SELECT {NEXT_RUN_ID}, 'run_log', {NOW}, {NOW}, *, 'SUCCESS', NULL FROM {NEXT_SYNC_METRICS}
"""

CLOSE_RUN_FAILURE_SQL = f"""
WITH attempt AS (
    SELECT {NEXT_RUN_ID} AS id, 'run_log_legacy' AS name, {NOW} AS started, {NOW} AS ended),
outcome AS {counters("run_log_legacy", "run_log_replica", watermark_of("run_log_legacy"))},
bad_keys AS (
    SELECT count(*) - count(pipeline_run_id) AS absent,
        count(pipeline_run_id) - count(DISTINCT pipeline_run_id) AS repeated
    FROM run_log_legacy WHERE last_update_date > {watermark_of("run_log_legacy")})
SELECT * FROM sync_control
UNION ALL
SELECT attempt.*, watermark_from, NULL, 0, 0, 0, 'FAILED',
    'Of the changes to run_log_legacy, ' || absent || ' have a null key and ' || repeated
        || ' repeat a key'
FROM attempt, outcome, bad_keys WHERE absent + repeated > 0
UNION ALL
SELECT attempt.*, outcome.*, 'SUCCESS', NULL
FROM attempt, outcome, bad_keys WHERE absent + repeated = 0
"""

APPLY_CONTROL_JOURNAL_SQL = """
WITH opened AS (
    SELECT * FROM sync_control
    UNION ALL
    SELECT sync_run_id, table_name, written_at, NULL, watermark_from, NULL, 0, 0, 0, 'RUNNING', NULL
    FROM sync_journal ANTI JOIN sync_control USING (sync_run_id)
    WHERE sync_status = 'RUNNING'
    QUALIFY row_number() OVER (PARTITION BY sync_run_id ORDER BY entry_id) = 1),
closes AS (
    SELECT * FROM sync_journal WHERE sync_status IN ('SUCCESS', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY sync_run_id, sync_status ORDER BY entry_id DESC) = 1),
last_close AS (
    SELECT * FROM closes
    QUALIFY row_number() OVER (PARTITION BY sync_run_id ORDER BY entry_id DESC) = 1)
SELECT o.sync_run_id, o.table_name, o.sync_start_timestamp,
    coalesce(l.written_at, o.sync_end_timestamp) AS sync_end_timestamp,
    o.watermark_from,
    if(s.entry_id IS NULL, o.watermark_to, s.watermark_to) AS watermark_to,
    if(s.entry_id IS NULL, o.rows_inserted, s.rows_inserted) AS rows_inserted,
    if(s.entry_id IS NULL, o.rows_updated, s.rows_updated) AS rows_updated,
    if(s.entry_id IS NULL, o.rows_processed, s.rows_processed) AS rows_processed,
    coalesce(l.sync_status, o.sync_status) AS sync_status,
    if(f.entry_id IS NULL, o.error_message, f.error_message) AS error_message
FROM opened o
LEFT JOIN last_close l ON l.sync_run_id = o.sync_run_id
LEFT JOIN closes s ON s.sync_run_id = o.sync_run_id AND s.sync_status = 'SUCCESS'
LEFT JOIN closes f ON f.sync_run_id = o.sync_run_id AND f.sync_status = 'FAILED'
"""

CLOSE_ABANDONED_RUNS_SQL = f"""
WITH abandoned AS (
    SELECT * FROM sync_control
    WHERE sync_status = 'RUNNING'
        AND coalesce(sync_start_timestamp < {NOW} - INTERVAL 1 HOUR, true))
SELECT * FROM sync_control ANTI JOIN abandoned USING (sync_run_id)
UNION ALL
SELECT * REPLACE (
    {NOW} AS sync_end_timestamp, 'FAILED' AS sync_status, 'abandoned' AS error_message)
FROM abandoned
"""

CONTROL_RETENTION_SQL = f"""
SELECT * FROM sync_control
QUALIFY (sync_status IN ('SUCCESS', 'FAILED')
        AND sync_start_timestamp < {NOW} - INTERVAL 14 DAY) IS NOT TRUE
    OR sync_run_id = max(sync_run_id) OVER ()
    OR sync_status = 'SUCCESS' AND watermark_to IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY table_name, sync_status
        ORDER BY watermark_to DESC NULLS LAST, sync_run_id DESC)
"""
