"""SQL equivalents of the ``reconciling`` plans."""

from tablesync.plans.shared_sql import (
    SOURCE_WITH_REPLICA_STATUS,
    RUN_COLUMN_NAMES,
    WATERMARK,
)

_VALUE_COLUMNS = RUN_COLUMN_NAMES[1:]
_DIFFERING = ", ".join(
    f"if(bool_or(s.{c} IS DISTINCT FROM r.{c}), '{c}', NULL)" for c in _VALUE_COLUMNS
)

RECONCILE_ROWS_SQL = f"""
WITH per_key AS (
    SELECT coalesce(s.pipeline_run_id, r.pipeline_run_id) AS run_id,
        count(s.pipeline_run_id) > 0 AS in_source, count(r.present) AS replica_rows,
        concat_ws(',', {_DIFFERING}) AS differing
    FROM run_log s
    FULL JOIN (SELECT *, true AS present FROM run_log_replica) r
        ON s.pipeline_run_id = r.pipeline_run_id
    GROUP BY run_id)
SELECT run_id AS pipeline_run_id,
    CASE WHEN replica_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
        WHEN differing <> '' THEN 'different'
        WHEN replica_rows > 1 THEN 'duplicated' END AS finding,
    replica_rows, if(finding = 'different', differing, NULL) AS differing_columns
FROM per_key WHERE finding IS NOT NULL
"""

RECONCILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS pairs,
        count(r.{c}) FILTER (s.{c} IS NULL) AS null_in_source,
        count(s.{c}) FILTER (r.{c} IS NULL) AS null_in_replica,
        count(*) FILTER (s.{c} <> r.{c}) AS values_differ
    FROM run_log s JOIN run_log_replica r USING (pipeline_run_id)"""
    for c in _VALUE_COLUMNS
)

DAILY_AGREEMENT_SQL = """
WITH tallies AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 's') AS s, count(*) FILTER (side = 'r') AS r
    FROM (SELECT *, 's' AS side FROM run_log UNION ALL SELECT *, 'r' FROM run_log_replica)
    GROUP BY ALL)
SELECT pipeline_id, pipeline_start_dt::DATE AS start_date,
    sum(s)::BIGINT AS source_rows, sum(r)::BIGINT AS replica_rows, bool_and(s = r) AS in_sync
FROM tallies GROUP BY ALL
"""

RECONCILE_KEY_RANGES_SQL = f"""
WITH marked AS (
    SELECT *, copies = 1 AND equal_copies = 1 AS healthy,
        count(*) FILTER (healthy) OVER (ORDER BY pipeline_run_id) AS healthy_so_far
    FROM {SOURCE_WITH_REPLICA_STATUS})
SELECT min(pipeline_run_id) AS first_run_id, max(pipeline_run_id) AS last_run_id,
    count(*) AS n_rows, count(*) FILTER (copies = 0) AS missing_rows
FROM marked WHERE NOT healthy GROUP BY healthy_so_far
"""

MISSED_CHANGES_SQL = f"""
WITH missed AS (
    SELECT pipeline_run_id, last_update_date, last_updated_by, copies > 0 AS in_replica,
        (SELECT max(r.last_update_date) FROM run_log_replica r
            WHERE r.pipeline_run_id = c.pipeline_run_id) AS replica_stamp
    FROM {SOURCE_WITH_REPLICA_STATUS} c WHERE equal_copies = 0 AND (last_update_date > {WATERMARK}) IS NOT TRUE)
SELECT *, CASE WHEN last_update_date IS NULL THEN 'null_stamp'
    WHEN last_update_date <= replica_stamp THEN 'not_newer'
    WHEN last_update_date = {WATERMARK} THEN 'tie' ELSE 'late' END AS cause
FROM missed
"""

FAILOVER_LOSS_REPORT_SQL = f"""
SELECT domain_id, provider_source_id, count(*) AS source_rows,
    count(*) FILTER (copies = 0) AS lost_rows,
    count(*) FILTER (copies > 0 AND equal_copies = 0) AS outdated_rows,
    count(DISTINCT pipeline_id) FILTER (equal_copies = 0) AS jobs_affected,
    min(last_update_date) FILTER (equal_copies = 0) AS oldest_unsaved,
    max(last_update_date) FILTER (equal_copies = 0) AS newest_unsaved
FROM {SOURCE_WITH_REPLICA_STATUS} GROUP BY ALL
"""

EXACT_UNMATCHED_SHARES_SQL = f"""
SELECT domain_id, count(*) AS source_rows, avg((equal_copies = 0)::INT) AS unmatched_share
FROM {SOURCE_WITH_REPLICA_STATUS} GROUP BY ALL
"""

REPLICA_ORPHAN_STEPS_SQL = f"""
SELECT pipeline_run_id, count(*) AS n_steps, max(modified_at) AS latest_step,
    any_value(CASE WHEN pipeline_id IS NULL THEN 'deleted'
        WHEN last_update_date > {WATERMARK} THEN 'pending' ELSE 'missed' END) AS cause
FROM run_steps_replica
ANTI JOIN run_log_replica USING (pipeline_run_id)
LEFT JOIN run_log USING (pipeline_run_id)
GROUP BY pipeline_run_id
"""
