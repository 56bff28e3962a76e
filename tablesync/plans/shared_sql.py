"""SQL fragments shared by multiple plans."""

NOW = "TIMESTAMP '2024-03-18'"
NO_WATERMARK = "TIMESTAMP '1900-01-01'"

RUN_COLUMNS = """
    pipeline_run_id, pipeline_id, domain_id, provider_source_id, orchestration_pipeline_nm,
    orchestration_pipeline_run_cd, pipeline_start_dt, pipeline_end_dt, pipeline_run_status,
    last_updated_by, last_update_date, version_nm, pipeline_exception_desc,
    parent_orchestration_pipeline_nm, parent_orchestration_pipeline_run_cd, adopter_id,
    calendar_fl, calendar_code, calendar_business_day_tag, schedule_timezone, timezone_offset
"""
RUN_COLUMN_NAMES = RUN_COLUMNS.replace(",", " ").split()
REQUIRED_COLUMNS = RUN_COLUMN_NAMES[:4]

# Maximum lengths of the run log's string columns, in code points.
LENGTH_LIMITS = {
    "orchestration_pipeline_nm": 250,
    "orchestration_pipeline_run_cd": 250,
    "pipeline_run_status": 80,
    "last_updated_by": 100,
    "version_nm": 250,
    "pipeline_exception_desc": 16777216,
    "parent_orchestration_pipeline_nm": 250,
    "parent_orchestration_pipeline_run_cd": 250,
    "calendar_fl": 1,
    "calendar_code": 100,
    "calendar_business_day_tag": 100,
    "schedule_timezone": 100,
    "timezone_offset": 10,
}
LACKS_REQUIRED = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
TOO_LONG = " OR ".join(
    f"length({name}) > {limit}" for name, limit in LENGTH_LIMITS.items()
)

WRITES = "(SELECT DISTINCT * FROM run_log_changes)"
RUN_LOG_SYNCS = "(SELECT * FROM sync_control WHERE table_name = 'run_log' AND sync_status = 'SUCCESS')"


def watermark_of(table_name: str) -> str:
    return f"""(
        SELECT coalesce(max(watermark_to), {NO_WATERMARK}) FROM sync_control
        WHERE table_name = '{table_name}' AND sync_status = 'SUCCESS')"""


WATERMARK = watermark_of("run_log")


def changes_after(watermark: str) -> str:
    return f"(SELECT * FROM run_log WHERE last_update_date > {watermark})"


CHANGES = changes_after(WATERMARK)


def rows_equal(left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in RUN_COLUMN_NAMES
    )


# Source rows with counts of the replica rows that match on the key and on all columns.
SOURCE_WITH_REPLICA_STATUS = f"""(
    SELECT s.*,
        (SELECT count(*) FROM run_log_replica r WHERE r.pipeline_run_id = s.pipeline_run_id)
            AS copies,
        (SELECT count(*) FROM run_log_replica r WHERE {rows_equal("r", "s")}) AS equal_copies
    FROM run_log s)"""


def build_upsert_sql(changes: str) -> str:
    """Build a query for the replica's contents after upserting ``changes``."""
    return f"""
        SELECT r.* FROM run_log_replica r ANTI JOIN {changes} c USING (pipeline_run_id)
        UNION ALL
        SELECT c.* FROM {changes} c LEFT JOIN run_log_replica r USING (pipeline_run_id)"""


def counters(
    source: str,
    replica: str,
    watermark: str,
    keys: str = "pipeline_run_id",
    stamp: str = "last_update_date",
) -> str:
    """Build a subquery for the watermark range and row counts of one sync."""
    return f"""(
        SELECT {watermark} AS watermark_from,
            coalesce(max({stamp}), {watermark}) AS watermark_to,
            count(*) - count(n) AS rows_inserted,
            count(n) AS rows_updated,
            coalesce(sum(coalesce(n, 1)), 0)::BIGINT AS rows_processed
        FROM {source}
        LEFT JOIN (SELECT {keys}, count(*) AS n FROM {replica} GROUP BY ALL) USING ({keys})
        WHERE {stamp} > {watermark})"""


NEXT_SYNC_METRICS = counters("run_log", "run_log_replica", WATERMARK)
NEXT_RUN_ID = "(SELECT coalesce(max(sync_run_id), 0) + 1 FROM sync_control)"

SUCCESS_MESSAGE = """
    'Sync completed. Run ID: ' || sync_run_id || '. Rows inserted: ' || rows_inserted
    || '. Rows updated: ' || rows_updated
    || '. Watermark: ' || watermark_from || ' -> ' || watermark_to"""


def build_validation_sql(relation: str) -> str:
    """Build a subquery that labels distinct rows with their constraint violation, if any.

    Rows with a null or placeholder key are excluded.
    """
    return f"""(
        SELECT *, CASE
            WHEN count(*) OVER (PARTITION BY pipeline_run_id) > 1 THEN 'unique'
            WHEN {LACKS_REQUIRED} THEN 'not_null'
            WHEN {TOO_LONG} THEN 'max_length' END AS reason
        FROM (SELECT DISTINCT * FROM {relation} WHERE pipeline_run_id <> 0))"""


def build_valid_rows_sql(relation: str) -> str:
    return f"SELECT * EXCLUDE (reason) FROM {build_validation_sql(relation)} WHERE reason IS NULL"
