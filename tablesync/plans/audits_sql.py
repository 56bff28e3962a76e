"""Reference SQL for the ``audits`` plans."""

from tablesync.plans.shared_sql import NO_WATERMARK, NOW, RUN_LOG_SYNCS, WRITES

WATERMARK_CHAIN_AUDIT_SQL = f"""
SELECT sync_run_id, table_name,
    coalesce(max(watermark_to) OVER earlier, {NO_WATERMARK}) AS expected_from,
    watermark_from, watermark_to,
    CASE WHEN watermark_from IS NULL OR watermark_to IS NULL THEN 'missing'
        WHEN watermark_to < watermark_from THEN 'rewind'
        WHEN watermark_from > expected_from THEN 'gap'
        WHEN watermark_from < expected_from THEN 'overlap' END AS finding
FROM sync_control WHERE sync_status = 'SUCCESS'
WINDOW earlier AS (
    PARTITION BY table_name ORDER BY sync_run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY finding IS NOT NULL
"""

_VIOLATION_CONDITIONS = {
    "unknown_status": "coalesce(sync_status, '') NOT IN ('RUNNING', 'SUCCESS', 'FAILED')",
    "missing_time": """sync_start_timestamp IS NULL
        OR sync_status IN ('SUCCESS', 'FAILED') AND sync_end_timestamp IS NULL""",
    "negative_duration": "sync_end_timestamp < sync_start_timestamp",
    "counter_mismatch": """sync_status = 'SUCCESS' AND (rows_inserted >= 0 AND rows_updated >= 0
        AND rows_processed = rows_inserted::HUGEINT + rows_updated) IS NOT TRUE""",
    "stray_watermark": "watermark_to IS NOT NULL AND sync_status IS DISTINCT FROM 'SUCCESS'",
    "missing_error": "sync_status = 'FAILED' AND (error_message IS NULL OR error_message = '')",
}

CONTROL_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT sync_run_id, '{rule}' AS rule, table_name FROM sync_control WHERE {condition}"
    for rule, condition in _VIOLATION_CONDITIONS.items()
)

OVERLAPPING_SYNCS_SQL = """
SELECT later.sync_run_id, later.table_name, later.sync_start_timestamp,
    count(*) AS open_attempts, max(earlier.sync_end_timestamp) AS busy_until
FROM sync_control later JOIN sync_control earlier USING (table_name)
WHERE earlier.sync_end_timestamp > later.sync_start_timestamp
    AND (earlier.sync_start_timestamp < later.sync_start_timestamp
        OR earlier.sync_start_timestamp = later.sync_start_timestamp
            AND earlier.sync_run_id < later.sync_run_id)
GROUP BY ALL
"""

FAILURE_OUTAGES_SQL = """
WITH finished AS (
    SELECT *, count(*) FILTER (sync_status = 'SUCCESS')
        OVER (PARTITION BY table_name ORDER BY sync_run_id) AS successes
    FROM sync_control WHERE sync_status IN ('SUCCESS', 'FAILED')),
outages AS (
    SELECT min(sync_run_id) AS first_run_id, table_name,
        first(sync_start_timestamp ORDER BY sync_run_id) AS started_at, count(*) AS failures,
        first(error_message ORDER BY sync_run_id) AS first_error, successes
    FROM finished WHERE sync_status = 'FAILED' GROUP BY table_name, successes)
SELECT o.* EXCLUDE (successes), s.sync_run_id AS recovered_by, s.sync_end_timestamp AS recovered_at,
    (floor(epoch(recovered_at)) - floor(epoch(started_at)))::BIGINT AS outage_sec
FROM outages o
LEFT JOIN finished s
    ON s.table_name = o.table_name AND s.successes = o.successes + 1 AND s.sync_status = 'SUCCESS'
"""

SCHEDULE_GAPS_SQL = f"""
WITH points AS (
    SELECT DISTINCT table_name, sync_start_timestamp AS point, false AS ongoing
    FROM sync_control WHERE point IS NOT NULL
    UNION ALL
    SELECT table_name, {NOW}, true FROM sync_control JOIN sync_tasks USING (table_name)
    WHERE task_state = 'started' GROUP BY table_name HAVING max(sync_start_timestamp) < {NOW}),
gaps AS (
    SELECT *, lag(point) OVER (PARTITION BY table_name ORDER BY point) AS gap_start,
        epoch_us(point) - epoch_us(gap_start) AS gap, schedule_minutes * 60000000::BIGINT AS tick
    FROM points JOIN sync_tasks USING (table_name) WHERE schedule_minutes > 0)
SELECT table_name, gap_start, point AS gap_end, (gap + tick // 2) // tick - 1 AS missed_ticks,
    ongoing
FROM gaps WHERE gap > tick + tick // 2
"""

STALLED_WATERMARKS_SQL = """
WITH successes AS (
    SELECT *, coalesce(watermark_from = watermark_to, false) AS idle,
        count(*) FILTER (NOT idle) OVER (PARTITION BY table_name ORDER BY sync_run_id) AS moves,
        sync_run_id = max(sync_run_id) OVER (PARTITION BY table_name) AS is_last
    FROM sync_control WHERE sync_status = 'SUCCESS')
SELECT min(sync_run_id) AS first_run_id, table_name, max(sync_run_id) AS last_run_id,
    count(*) AS idle_runs,
    first(watermark_to ORDER BY sync_run_id) AS watermark,
    first(sync_start_timestamp ORDER BY sync_run_id) AS started_at,
    last(sync_start_timestamp ORDER BY sync_run_id) AS last_seen_at,
    bool_or(is_last) AS ongoing
FROM successes WHERE idle GROUP BY table_name, moves HAVING idle_runs >= 5
"""

RECONCILE_SYNC_COUNTS_SQL = f"""
WITH held AS (
    SELECT sync_run_id, count(*) AS n
    FROM {RUN_LOG_SYNCS} s JOIN {WRITES} w
        ON w.last_update_date > s.watermark_from AND w.last_update_date <= s.watermark_to
    WHERE w.committed_at <= s.sync_start_timestamp AND NOT EXISTS (
        FROM run_log_changes later
        WHERE later.pipeline_run_id = w.pipeline_run_id AND later.change_id > w.change_id
            AND later.committed_at <= s.sync_start_timestamp)
    GROUP BY sync_run_id)
SELECT sync_run_id,
    CASE WHEN sync_start_timestamp IS NOT NULL AND watermark_from IS NOT NULL
        AND watermark_to IS NOT NULL THEN coalesce(n, 0) END AS expected_rows,
    rows_inserted + rows_updated AS logged_rows,
    CASE WHEN logged_rows = expected_rows THEN 'match' WHEN logged_rows < expected_rows THEN 'short'
        WHEN logged_rows > expected_rows THEN 'excess' ELSE 'unknown' END AS finding
FROM {RUN_LOG_SYNCS} LEFT JOIN held USING (sync_run_id)
"""
