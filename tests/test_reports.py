"""Edge-case tests for reports, with manually computed expected results."""

from datetime import date, datetime

from tablesync.operators import audits, backlog, history, monitoring, reconcile
from tablesync.schemas import (
    INITIAL_WATERMARK,
    RUN_LOG,
    RUN_LOG_CHANGES,
    SYNC_CONTROL,
    SYNC_TASKS,
)
from tests.support import at, attempt, create_df, run, write


def create_control_df(spark, *attempts):
    return create_df(spark, attempts, SYNC_CONTROL)


def make_timed_attempt(run_id, start, end, status="SUCCESS", **overrides):
    return attempt(run_id, status, start, sync_end_timestamp=at(end), **overrides)


def test_durations_count_wall_clock_second_boundaries(spark):
    dst_gap_timestamps = {
        "sync_start_timestamp": datetime(2024, 3, 10, 1, 59, 59),
        "sync_end_timestamp": datetime(2024, 3, 10, 3, 0, 1),
    }
    control_df = create_control_df(
        spark,
        make_timed_attempt(1, "10:00:00.900", "10:00:01.100"),
        attempt(2, "RUNNING", "10:00"),
        attempt(3, "FAILED", **dst_gap_timestamps),
    )
    stats_df = monitoring.daily_stats(control_df).select(
        "sync_date", "total_runs", "avg_duration_sec"
    )
    assert stats_df.collect() == [
        (date(2024, 3, 10), 1, 3602.0),
        (date(2024, 1, 1), 1, 1.0),
    ]


def test_recent_attempts_and_backlog_can_be_filtered_by_table(spark):
    control_df = create_control_df(
        spark,
        attempt(1, "SUCCESS", "00:00", watermark_to=at("08:00")),
        attempt(2, "FAILED", "00:00:00.000001"),
        attempt(3, "SUCCESS", "12:00", watermark_to=at("12:00"), table_name="other"),
    )
    recent_df = monitoring.runs_since(
        control_df, datetime(2024, 1, 2), table_name="run_log"
    )
    assert [row.sync_run_id for row in recent_df.collect()] == [2]
    source_df = create_df(spark, [run(1, "A", "10:00")])
    assert monitoring.count_pending_rows(source_df, control_df, RUN_LOG).first() == (0,)
    assert monitoring.count_pending_rows(
        source_df, control_df, RUN_LOG, "run_log"
    ).first() == (1,)


def test_error_signatures_mask_quotes_before_digits_and_lowercase_only_ascii(spark):
    # Synthetic error message.
    error = "  Échec\t 'T 1' IN  42 rows, it's OVER \r\n'second' line"
    control_df = create_control_df(spark, attempt(1, "FAILED", error_message=error))
    assert (
        monitoring.group_by_error_signature(control_df).first()[0]
        == "Échec ? in # rows, it's over"
    )


def test_adjacent_and_unfinished_attempts_do_not_overlap_later_attempts(spark):
    control_df = create_control_df(
        spark,
        make_timed_attempt(1, "09:00", None),
        make_timed_attempt(2, "10:00", "10:05"),
        make_timed_attempt(3, "10:05", "10:20"),
        make_timed_attempt(4, "10:05", "10:10"),
        make_timed_attempt(5, "10:09", None),
    )
    overlaps_df = audits.find_overlapping_syncs(control_df).select(
        "sync_run_id", "open_attempts", "busy_until"
    )
    assert sorted(overlaps_df.collect()) == [(4, 1, at("10:20")), (5, 2, at("10:20"))]


def test_schedule_gap_must_exceed_one_and_a_half_intervals(spark):
    starts = ["10:00", "10:15", "10:15", "10:40"]
    control_df = create_control_df(
        spark, *(attempt(n, None, start) for n, start in enumerate(starts))
    )
    task = {"table_name": "run_log", "schedule_minutes": 10, "task_state": "started"}
    gaps_df = audits.find_schedule_gaps(
        control_df, create_df(spark, [task], SYNC_TASKS), now=at("11:00")
    )
    assert sorted(gaps_df.drop("table_name").collect()) == [
        (at("10:15"), at("10:40"), 2, False),
        (at("10:40"), at("11:00"), 1, True),
    ]


def test_change_is_pending_from_commit_until_watermark_reaches_it(spark):
    early_watermark = datetime(1800, 1, 1)
    control_df = create_control_df(
        spark,
        make_timed_attempt(1, None, "01:30", watermark_to=early_watermark),
        make_timed_attempt(2, None, "03:00", watermark_to=at("00:30")),
    )
    changes = [
        write(1, "00:10", run(1, last_update_date=INITIAL_WATERMARK)),
        write(2, "01:00", run(1, "A", "00:30")),
        write(3, "02:30", run(2, "A", "02:30")),
    ]
    feed_df = create_df(spark, changes * 2, RUN_LOG_CHANGES)
    timeline_df = backlog.backlog_timeline(
        feed_df, control_df, RUN_LOG, at("00:00"), at("03:00")
    )
    assert sorted(timeline_df.collect()) == [
        (at("00:00"), INITIAL_WATERMARK, 0, None),
        (at("01:00"), INITIAL_WATERMARK, 1, at("01:00")),
        (at("02:00"), early_watermark, 2, at("00:10")),
        (at("03:00"), at("00:30"), 1, at("02:30")),
    ]


def test_history_tracks_reverted_states_and_ignores_timestamp_only_changes(spark):
    changes = [
        write(n, f"0{n}:00", run(1, state, f"0{n}:00"))
        for n, state in enumerate("AABA")
    ]
    versions_df = history.build_version_history(
        create_df(spark, changes * 2, RUN_LOG_CHANGES), RUN_LOG
    )
    assert sorted(
        versions_df.select("version_no", "valid_from", "valid_to").collect()
    ) == [
        (1, at("00:00"), at("02:00")),
        (2, at("02:00"), at("03:00")),
        (3, at("03:00"), None),
    ]


def test_digests_detect_column_shifts_and_duplicate_pairs(spark):
    cases = {
        "moved": ([run(1, calendar_code="x")], [run(1, calendar_business_day_tag="x")]),
        "emptied": ([run(1)], [run(1, calendar_code="")]),
        "repeated": ([run(1), run(1)], [run(2), run(2)]),
        "reordered": ([run(1), run(2)], [run(2), run(1)]),
    }
    source_df, replica_df = (
        create_df(
            spark,
            (row | {"version_nm": case} for case in cases for row in cases[case][side]),
        )
        for side in (0, 1)
    )
    digests_df = reconcile.reconcile_digests(
        source_df, replica_df, RUN_LOG, by=["version_nm"]
    )
    assert [row.version_nm for row in digests_df.collect() if row.in_sync] == [
        "reordered"
    ]
