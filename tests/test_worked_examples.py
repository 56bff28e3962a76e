"""Tests that check reports against hand-computed results on a small export."""

from collections import Counter
from datetime import date

import pytest

from tablesync import schemas
from tablesync.plans.catalog import all_plans
from tests.support import at, attempt, run, run_plans_concurrently, write_parquet, write


def make_hierarchy_run(
    key, status, timestamp, run_code=None, parent_code=None, **overrides
):
    hierarchy_fields = {
        "orchestration_pipeline_run_cd": run_code,
        "parent_orchestration_pipeline_run_cd": parent_code,
    }
    return run(key, status, timestamp, **hierarchy_fields, **overrides)


def make_control_row(run_id, status, start, end, since=None, until=None, **overrides):
    timestamps = {
        "sync_end_timestamp": at(end),
        "watermark_from": at(since),
        "watermark_to": at(until),
    }
    return (
        attempt(run_id, status, start, **timestamps)
        | dict.fromkeys(schemas.COUNTERS, 0)
        | overrides
    )


def step(key, step_no, timestamp=None):
    return {"pipeline_run_id": key, "step_no": step_no, "modified_at": at(timestamp)}


# The run log's watermark is 10:00.
SOURCE = [
    make_hierarchy_run(1, "A", "08:00", "a"),
    make_hierarchy_run(2, "B", "09:00", "b", "a"),
    make_hierarchy_run(3, "A", "10:00", "c", "d", pipeline_id=2),
    make_hierarchy_run(5, "A", "08:00"),
    make_hierarchy_run(6, "A", None, "d", "c"),
    make_hierarchy_run(7, None, "11:00", domain_id=2),
    make_hierarchy_run(8, "A", "09:30", domain_id=2),
    make_hierarchy_run(9, "A", "13:00", domain_id=2),
]
REPLICA = [
    SOURCE[0],
    make_hierarchy_run(2, "A", "09:00", "b", "a"),
    SOURCE[3],
    *[make_hierarchy_run(7, "A", None, domain_id=2)] * 2,
    make_hierarchy_run(None, "A", None, calendar_fl="no"),
]
CONTROL = [
    make_control_row(
        1,
        "SUCCESS",
        "08:00",
        "08:01",
        None,
        "08:00",
        watermark_from=schemas.INITIAL_WATERMARK,
    ),
    make_control_row(
        2, "FAILED", "09:00:00.900", "09:01", "08:00", error_message="first"
    ),
    make_control_row(3, "RUNNING", "09:10", None, "08:00"),
    make_control_row(4, "FAILED", "09:20", "09:19", "08:00", "23:00"),
    make_control_row(
        5, "SUCCESS", "10:00", "10:00:30", "09:00", "10:00", rows_processed=1
    ),
    *(
        make_control_row(
            n, "SUCCESS", f"12:{n}", "13:00", "12:00", "12:00", table_name="idle"
        )
        for n in range(10, 15)
    ),
    make_control_row(20, "FAILED", None, None, error_message="last"),
]
FEED = [
    write(1, "07:58", run(1, "A", "07:58")),
    write(
        2,
        "10:00",
        run(1, "B", "07:55", last_updated_by="ann", pipeline_end_dt=at("09:00")),
    ),
    *[write(3, "10:30", run(1, "B", "10:00", pipeline_end_dt=at("09:00")))] * 2,
]
TABLES = {
    schemas.RUN_LOG: SOURCE,
    schemas.RUN_LOG_REPLICA: REPLICA,
    schemas.RUN_LOG_LEGACY: [run(0), run(0), run(0, domain_id=None)],
    schemas.RUN_LOG_CHANGES: FEED,
    schemas.SYNC_CONTROL: CONTROL,
    schemas.RUN_STEPS_REPLICA: [
        *(step(key, 1) for key in (1, 4, 6, 9)),
        step(4, 2, "07:00"),
    ],
}

EXPECTED = {
    "sync_diagnosis": [(at("13:00"), at("12:00"), 1, at("10:00"), 2)],
    "watermark_chain_audit": [
        (5, "run_log", at("08:00"), at("09:00"), at("10:00"), "gap"),
        (10, "idle", schemas.INITIAL_WATERMARK, at("12:00"), at("12:00"), "gap"),
    ],
    "control_row_audit": [
        (4, "negative_duration", "run_log"),
        (4, "stray_watermark", "run_log"),
        (4, "missing_error", "run_log"),
        (5, "counter_mismatch", "run_log"),
        (20, "missing_time", "run_log"),
    ],
    "failure_outages": [
        (2, "run_log", at("09:00:00.900"), 2, "first", 5, at("10:00:30"), 3630),
        (20, "run_log", None, 1, "last", None, None, None),
    ],
    "stalled_watermarks": [
        (10, "idle", 14, 5, at("12:00"), at("12:10"), at("12:14"), True)
    ],
    "reconcile_key_ranges": [(2, 3, 2, 1), (6, 9, 4, 3)],
    "missed_changes": [
        (2, at("09:00"), None, True, at("09:00"), "not_newer"),
        (3, at("10:00"), None, False, None, "tie"),
        (6, None, None, False, None, "null_stamp"),
        (8, at("09:30"), None, False, None, "late"),
    ],
    "failover_loss_report": [
        (1, 1, 5, 2, 1, 2, at("09:00"), at("10:00")),
        (2, 1, 3, 2, 1, 1, at("09:30"), at("13:00")),
    ],
    "replica_orphan_steps": [
        (4, 2, at("07:00"), "deleted"),
        (6, 1, None, "missed"),
        (9, 1, None, "pending"),
    ],
    "change_field_audit": [
        (2, "pipeline_run_status", 1, at("10:00"), "ann", "A", "B"),
        (
            2,
            "pipeline_end_dt",
            1,
            at("10:00"),
            "ann",
            None,
            "2024-01-01 09:00:00.000000",
        ),
    ],
    "replication_lag_daily": [(date(2024, 1, 1), 3, 1, 1, 105.0, 180.0)],
    "lookback_tradeoff": [
        (0, 0, 2, 0),
        (1, 1, 1, 1),
        (10, 2, 0, 1),
        (60, 2, 0, 2),
        *((minutes, 2, 0, 5) for minutes in (360, 1440, 10080)),
    ],
    "run_tree_sync_status": [
        (1, 2, 1, "torn"),
        (3, 2, 0, "absent"),
        (5, 1, 1, "complete"),
        *((key, 1, 0, "absent") for key in (7, 8, 9)),
    ],
}
# For reports with one row per rule or column: (total row count, rows with nonzero findings).
EXPECTED_FINDINGS = {
    "constraint_violations": (
        36,
        [
            ("run_log_legacy", "unique", "pipeline_run_id", 2),
            ("run_log_legacy", "not_null", "domain_id", 1),
            ("run_log_replica", "unique", "pipeline_run_id", 1),
            ("run_log_replica", "not_null", "pipeline_run_id", 1),
            ("run_log_replica", "max_length", "calendar_fl", 1),
        ],
    ),
    "reconcile_columns": (
        20,
        [("pipeline_run_status", 5, 2, 0, 1), ("last_update_date", 5, 0, 2, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("worked")
    for spec, rows in TABLES.items():
        write_parquet(rows, export_dir / f"{spec.name}.parquet", spec)
    plans = {name: all_plans()[name] for name in EXPECTED | EXPECTED_FINDINGS}
    return run_plans_concurrently(plans, spark, export_dir)


@pytest.mark.parametrize("report", EXPECTED)
def test_report_returns_expected_rows(results, report):
    assert Counter(map(tuple, results[report].result().rows)) == Counter(
        EXPECTED[report]
    )


@pytest.mark.parametrize("report", EXPECTED_FINDINGS)
def test_report_returns_expected_findings(results, report):
    expected_row_count, expected_findings = EXPECTED_FINDINGS[report]
    rows = list(map(tuple, results[report].result().rows))
    findings = [
        row
        for row in rows
        if any(row[-3:] if report == "reconcile_columns" else row[-1:])
    ]
    assert (len(rows), Counter(findings)) == (
        expected_row_count,
        Counter(expected_findings),
    )
