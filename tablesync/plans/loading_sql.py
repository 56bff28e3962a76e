"""SQL equivalents of the ``loading`` plans."""

from tablesync.plans.shared_sql import (
    LACKS_REQUIRED,
    LENGTH_LIMITS,
    NO_WATERMARK,
    REQUIRED_COLUMNS,
    RUN_COLUMN_NAMES,
    RUN_COLUMNS,
    TOO_LONG,
    counters,
    build_validation_sql,
    build_valid_rows_sql,
)

BOOTSTRAP_SOURCE_SQL = build_valid_rows_sql("run_log_legacy")

BOOTSTRAP_REJECTS_SQL = (
    f"SELECT * FROM {build_validation_sql('run_log_legacy')} WHERE reason IS NOT NULL"
)

INSTALL_AND_FIRST_SYNC_SQL = f"""
WITH source AS ({BOOTSTRAP_SOURCE_SQL})
SELECT 1::BIGINT AS sync_run_id, 'run_log' AS table_name, *, 'SUCCESS' AS sync_status,
    (SELECT count(*) FROM source) AS source_rows,
    (SELECT count(*) FROM run_log_legacy) AS replica_rows
FROM {counters("source", "run_log_legacy", NO_WATERMARK)}
"""

_RULE_COUNTS = [
    *(("not_null", name, f"count(*) - count({name})") for name in REQUIRED_COLUMNS),
    (
        "unique",
        "pipeline_run_id",
        "count(pipeline_run_id) - count(DISTINCT pipeline_run_id)",
    ),
    *(
        ("max_length", c, f"count(*) FILTER (length({c}) > {n})")
        for c, n in LENGTH_LIMITS.items()
    ),
]

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{name}' AS column_name, {count} AS n_rows"
    f" FROM {table}"
    for table in ("run_log_legacy", "run_log_replica")
    for rule, name, count in _RULE_COUNTS
)

_REQUESTS = """
requests AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*\\{')
            THEN payload END AS doc
    FROM run_log_inserts),
fields AS (
    SELECT request_id, submitted_by, received_at, f.key AS name, f.type, f.value
    FROM requests, json_each(doc) f
    QUALIFY row_number() OVER (PARTITION BY request_id, f.key ORDER BY f.id DESC) = 1)
"""

_TIME_COLUMNS = ("pipeline_start_dt", "pipeline_end_dt", "last_update_date")
_DEFAULTS = {"last_updated_by": "r.submitted_by", "last_update_date": "r.received_at"}


def _get_typed_column(col_name: str) -> str:
    return (
        "as_text"
        if col_name in LENGTH_LIMITS
        else "as_time" if col_name in _TIME_COLUMNS else "as_id"
    )


_VALUES = ",\n".join(
    f"if(bool_or(name = '{name}'), max({_get_typed_column(name)}) FILTER (name = '{name}'),"
    f" {_DEFAULTS.get(name, 'NULL')}) AS {name}"
    for name in RUN_COLUMN_NAMES
)
_MISTYPED = " OR ".join(
    f"name = '{name}' AND {_get_typed_column(name)} IS NULL"
    for name in RUN_COLUMN_NAMES
)

# One row per request, with its typed columns and any row-level validation error.
# Key conflicts are checked separately.
PARSED_REQUESTS = rf"""(
WITH {_REQUESTS},
typed AS (
    SELECT request_id, name, type,
        if(type = 'VARCHAR', value ->> '$', NULL) AS as_text,
        if(type IN ('BIGINT', 'UBIGINT'), try_cast(value::VARCHAR AS BIGINT), NULL) AS as_id,
        if(regexp_full_match(as_text, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,9}})?'),
            try_cast(as_text[:26] AS TIMESTAMP), NULL) AS as_time
    FROM fields),
pivoted AS (
    SELECT request_id, r.submitted_by, payload, {_VALUES},
        doc IS NULL OR coalesce(bool_or(type <> 'NULL' AND ({_MISTYPED})), false) AS unreadable
    FROM requests r LEFT JOIN typed USING (request_id)
    GROUP BY request_id, r.submitted_by, r.received_at, payload, doc)
SELECT *, CASE WHEN unreadable THEN 'unreadable' WHEN {LACKS_REQUIRED} THEN 'not_null'
    WHEN {TOO_LONG} THEN 'max_length' END AS reason
FROM pivoted)"""

_CHECKED_REQUESTS = f"""(
SELECT * REPLACE (coalesce(reason, CASE
    WHEN pipeline_run_id IN (SELECT pipeline_run_id FROM run_log) THEN 'key_exists'
    WHEN request_id > min(request_id) OVER (PARTITION BY pipeline_run_id, reason)
        THEN 'key_repeated' END) AS reason)
FROM {PARSED_REQUESTS})"""

LOAD_RUN_INSERTS_SQL = (
    f"SELECT {RUN_COLUMNS} FROM {_CHECKED_REQUESTS} WHERE reason IS NULL"
)

REJECTED_INSERTS_SQL = f"""
SELECT request_id, submitted_by, reason, payload FROM {_CHECKED_REQUESTS} WHERE reason IS NOT NULL
"""

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {_REQUESTS}
SELECT submitted_by, name AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number' END AS json_type,
    name IN {tuple(RUN_COLUMN_NAMES)} AS declared,
    count(*) AS n_requests, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM fields GROUP BY ALL
"""
