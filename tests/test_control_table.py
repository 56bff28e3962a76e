"""Tests for control table maintenance and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pytest

from tablesync import ControlTable, TableSyncError, init_control
from tablesync.jobs import control as control_job
from tablesync.jobs import control_upkeep
from tablesync.jobs.arranging import compact
from tablesync.jobs.merging import MergeResult
from tablesync.operators.capture import get_latest_watermarks
from tablesync.schemas import SYNC_CONTROL, SYNC_JOURNAL
from tests.hostile import generate_edge_case_tables
from tests.support import at, collect_row_counts, create_df

TABLES = generate_edge_case_tables(seed=2)
MERGE_RESULT = MergeResult(1, 2, 3, at("12:00"))


@pytest.fixture
def control(spark, new_table):
    control_df = create_df(spark, TABLES[SYNC_CONTROL], SYNC_CONTROL)
    return ControlTable(
        new_table("control").create(control_df), lambda: datetime(2024, 3, 18)
    )


def test_run_can_be_closed_after_table_rewrite(new_table):
    control = init_control(new_table("control"))
    first_run = control.open_run("a")
    second_run = control.open_run("b")
    control.table.overwrite(control.read().coalesce(1))
    control.close_run_success(first_run, MERGE_RESULT)
    control.close_run_failure(second_run, 'two\nlines, "quoted" \\ 🛑')
    assert collect_row_counts(
        control.read(), "sync_run_id", "sync_status", "watermark_to", "error_message"
    ) == {
        (1, "SUCCESS", at("12:00"), None): 1,
        (2, "FAILED", None, 'two\nlines, "quoted" \\ 🛑'): 1,
    }


def test_run_cannot_succeed_after_concurrent_run_advances_watermark(new_table):
    control = init_control(new_table("control"))
    slow_run = control.open_run("a")
    fast_run = control.open_run("a")
    control.close_run_success(fast_run, MERGE_RESULT)
    with pytest.raises(TableSyncError, match="moved the watermark"):
        control.close_run_success(slow_run, MERGE_RESULT)


def test_apply_control_journal_is_idempotent(spark, control):
    journal_df = create_df(spark, TABLES[SYNC_JOURNAL], SYNC_JOURNAL)
    control_upkeep.apply_control_journal(control, journal_df)
    expected = collect_row_counts(control.read())
    control_upkeep.apply_control_journal(control, journal_df)
    assert collect_row_counts(control.read()) == expected


def test_close_abandoned_runs_is_idempotent_and_preserves_watermarks(control):
    watermarks = collect_row_counts(get_latest_watermarks(control.read()))
    for _ in range(2):
        control_upkeep.close_abandoned_runs(control)
    assert control.table.version() == 2
    assert collect_row_counts(get_latest_watermarks(control.read())) == watermarks


def test_archiving_recovers_from_crash_without_data_loss_or_duplicates(
    control, new_table
):
    snapshot = new_table("before").create(control.read())
    archive = new_table("archive")
    # Simulate a crash by archiving from a copy: rows reach the archive but remain in the original.
    control_copy = ControlTable(
        new_table("copy").create(snapshot.read()), control.clock
    )
    for table in (control_copy, control, control):
        control_upkeep.archive_old_runs(table, archive)

    assert not archive.read().isEmpty()
    assert collect_row_counts(archive.read()) + collect_row_counts(
        control.read()
    ) == collect_row_counts(snapshot.read())
    max_run_id = max(row["sync_run_id"] for row in TABLES[SYNC_CONTROL])
    watermark = dict(get_latest_watermarks(snapshot.read()).collect())["run_log"]
    new_run = control.open_run("run_log").run
    assert (new_run.sync_run_id, new_run.watermark_from) == (max_run_id + 1, watermark)


def test_archiving_after_reset_keeps_rows_with_reused_run_ids(new_table):
    archive = new_table("archive")
    for name in ("before", "after"):
        control = init_control(
            new_table("control"), replace=True, clock=lambda: at("10:00")
        )
        for _ in range(3):
            control.close_run_failure(control.open_run(name), "failed")
        control_upkeep.archive_old_runs(replace(control, clock=datetime.now), archive)
    archived_counts = collect_row_counts(archive.read(), "table_name", "sync_run_id")
    assert archived_counts == {
        (name, n): 1 for name in ("before", "after") for n in (1, 2)
    }


@pytest.mark.parametrize("as_separate_applications", [False, True])
def test_concurrent_runs_get_unique_ids_with_bounded_rescans(
    new_table, monkeypatch, as_separate_applications
):
    next_run_spy = Mock(wraps=control_job.next_run)
    monkeypatch.setattr(control_job, "next_run", next_run_spy)
    if as_separate_applications:
        monkeypatch.setattr(control_job, "_turns", nullcontext)
    control = init_control(new_table("control"))
    table_names = [f"table {n}" for n in range(16)]
    with ThreadPoolExecutor(len(table_names)) as pool:
        list(
            pool.map(
                lambda name: control.audited(name, lambda _: MERGE_RESULT, True),
                table_names,
            )
        )

    assert next_run_spy.call_count <= 1.25 * len(table_names)
    compact(control.table, SYNC_CONTROL.keys)
    run_counts = collect_row_counts(control.read(), "sync_run_id", "sync_status")
    assert run_counts == {(n + 1, "SUCCESS"): 1 for n in range(len(table_names))}
