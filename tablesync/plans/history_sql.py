"""SQL equivalents of the ``history`` plans."""

from tablesync.plans.shared_sql import (
    NO_WATERMARK,
    NOW,
    RUN_COLUMN_NAMES,
    RUN_COLUMNS,
    RUN_LOG_SYNCS,
    WATERMARK,
    WRITES,
)
from tablesync.plans.streams_sql import STREAM_LATE_STAMPS_SQL

_CONTENT_COLUMNS = [
    c for c in RUN_COLUMN_NAMES if c not in ("last_update_date", "last_updated_by")
]
_RUN_WINDOW = "WINDOW run AS (PARTITION BY pipeline_run_id ORDER BY change_id)"

ROW_VERSION_HISTORY_SQL = f"""
WITH starts AS (
    SELECT * FROM {WRITES} {_RUN_WINDOW}
    QUALIFY {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER run" for c in _CONTENT_COLUMNS)})
SELECT {RUN_COLUMNS}, (row_number() OVER run)::INT AS version_no,
    committed_at AS valid_from, lead(committed_at) OVER run AS valid_to
FROM starts {_RUN_WINDOW}
"""


def _cast_to_varchar(col_name: str) -> str:
    if col_name.endswith("_dt"):
        return f"strftime({col_name}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"{col_name}::VARCHAR"


CHANGE_FIELD_AUDIT_SQL = f"WITH writes AS {WRITES}\n" + "\nUNION ALL\n".join(
    f"""SELECT change_id, '{c}' AS column_name, pipeline_run_id, committed_at,
        last_updated_by AS changed_by,
        lag({_cast_to_varchar(c)}) OVER run AS old_value, {_cast_to_varchar(c)} AS new_value
    FROM writes {_RUN_WINDOW} QUALIFY row_number() OVER run > 1 AND old_value IS DISTINCT FROM new_value"""
    for c in _CONTENT_COLUMNS
)

STAMP_RELIABILITY_SQL = f"""
WITH measured AS (
    SELECT *, epoch_us(committed_at) - epoch_us(last_update_date) AS delay,
        max(last_update_date) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM {WRITES} {_RUN_WINDOW})
SELECT last_updated_by, count(*) AS writes, count(*) - count(last_update_date) AS null_stamps,
    count(*) FILTER (last_update_date <= earlier) AS not_advanced,
    count(*) FILTER (delay > 60000000) AS behind, count(*) FILTER (delay < 0) AS ahead,
    min(delay) AS min_delay_us, max(delay) AS max_delay_us
FROM measured GROUP BY ALL
"""

ROW_SYNC_ATTRIBUTION_SQL = f"""
SELECT pipeline_run_id, last_update_date,
    min(s.sync_run_id) AS sync_run_id, count(s.sync_run_id) AS covering_syncs
FROM run_log
LEFT JOIN {RUN_LOG_SYNCS} s
    ON last_update_date > watermark_from AND last_update_date <= watermark_to
GROUP BY ALL
"""

REPLICATION_LAG_DAILY_SQL = f"""
WITH syncs AS (
    SELECT * FROM {RUN_LOG_SYNCS}
    WHERE sync_start_timestamp IS NOT NULL AND sync_end_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_start_timestamp ORDER BY sync_run_id) = 1),
lags AS (
    SELECT committed_at, (epoch_us(sync_end_timestamp) - epoch_us(committed_at)) / 1e6 AS lag_sec
    FROM {WRITES} w ASOF LEFT JOIN syncs s ON w.committed_at <= s.sync_start_timestamp)
SELECT committed_at::DATE AS commit_date, count(*) AS writes,
    count(*) - count(lag_sec) AS unsynced, count(*) FILTER (lag_sec > 60) AS over_minute,
    avg(lag_sec) AS avg_lag_sec, max(lag_sec) AS max_lag_sec
FROM lags GROUP BY ALL
"""

LOOKBACK_TRADEOFF_SQL = f"""
SELECT minutes AS lookback_minutes,
    count(*) FILTER (late.last_update_date > watermark - to_minutes(minutes)) AS writes_caught,
    count(change_id) - writes_caught AS writes_missed,
    (SELECT count(*) FROM run_log s WHERE s.last_update_date <= {WATERMARK}
        AND s.last_update_date > {WATERMARK} - to_minutes(minutes)) AS rows_read_again
FROM unnest([0, 1, 10, 60, 360, 1440, 10080]) AS choices(minutes)
LEFT JOIN ({STREAM_LATE_STAMPS_SQL}) late ON true
GROUP BY minutes
"""

BACKLOG_TIMELINE_SQL = f"""
WITH hours AS (
    SELECT as_of, coalesce(max(watermark_to), {NO_WATERMARK}) AS watermark
    FROM generate_series(TIMESTAMP '2024-02-12', {NOW}, INTERVAL 1 HOUR) AS series(as_of)
    LEFT JOIN {RUN_LOG_SYNCS} ON sync_end_timestamp <= as_of
    GROUP BY as_of)
SELECT as_of, watermark,
    count(DISTINCT change_id) AS pending_writes, min(committed_at) AS oldest_pending
FROM hours LEFT JOIN run_log_changes ON committed_at <= as_of AND last_update_date > watermark
GROUP BY ALL
"""
