"""SQL equivalents of the ``previews`` plans."""

from tablesync.plans.shared_sql import (
    CHANGES,
    NEXT_RUN_ID,
    NEXT_SYNC_METRICS,
    NO_WATERMARK,
    build_upsert_sql,
)

LAST_WATERMARK_SQL = f"""
SELECT table_name,
    coalesce(max(watermark_to) FILTER (sync_status = 'SUCCESS'), {NO_WATERMARK}) AS watermark
FROM sync_control GROUP BY table_name
"""

NEXT_RUN_ID_SQL = f"SELECT {NEXT_RUN_ID} AS sync_run_id"

CHANGED_ROWS_SQL = f"""
SELECT c.*,
    if(EXISTS (FROM run_log_replica r WHERE r.pipeline_run_id = c.pipeline_run_id),
        'update', 'insert') AS action
FROM {CHANGES} c
"""

NEXT_WATERMARK_SQL = f"SELECT watermark_to FROM {NEXT_SYNC_METRICS}"

COUNT_INSERTS_SQL = f"SELECT rows_inserted FROM {NEXT_SYNC_METRICS}"

COUNT_UPDATES_SQL = f"SELECT rows_updated FROM {NEXT_SYNC_METRICS}"

MERGE_METRICS_SQL = f"SELECT * FROM {NEXT_SYNC_METRICS}"

MERGE_UPSERT_SQL = build_upsert_sql(CHANGES)
