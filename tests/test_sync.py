"""Tests for the audited sync using small hand-built tables."""

import threading
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tablesync import ControlTable, Field, Table, TablePair, TableSpec, init_control
from tablesync.errors import SchemaMismatch, TableSyncError
from tablesync.functions.wallclock import ntz_literal
from tablesync.jobs import sync
from tablesync.jobs.arranging import copy_into, partition_by_key
from tablesync.jobs.merging import MergeResult
from tablesync.jobs.recovery import restore
from tablesync.jobs.rollback import roll_back
from tablesync.jobs.summary import refresh_summary, summarise
from tablesync.operators.monitoring import run_summary
from tablesync.schemas import COUNTERS, INITIAL_WATERMARK, RUN_LOG, SYNC_CONTROL
from tablesync.sources.layout import PartitionSpec
from tablesync.sources.table import FILE
from tests.support import (
    at,
    attempt,
    collect_row_counts,
    create_df,
    run,
    count_by_key_and_status,
)


class SyncHarness:
    """Test harness with a mutable source, a replica and a control table."""

    def __init__(self, spark, base_dir, replica=(), watermark=None, days=None):
        self.spark, self.rows = spark, []
        self.replica = Table(spark, f"{base_dir}/replica")
        self.replica.create(create_df(spark, replica), days)
        history = (
            [attempt(1, "SUCCESS", watermark_to=at(watermark))] if watermark else []
        )
        control = Table(spark, f"{base_dir}/control")
        self.control = ControlTable(
            control.create(create_df(spark, history, SYNC_CONTROL))
        )
        self.pair = TablePair(
            RUN_LOG, lambda: create_df(spark, self.rows), self.replica
        )

    def sync(self, *rows, **options):
        self.rows = rows or self.rows
        return sync.sync_once(replace(self.pair, **options), self.control)


class SimulatedCrash(BaseException):
    """Simulates a process crash, which bypasses normal error handling."""


class CrashingControlTable(ControlTable):
    def close_run_success(self, attempt, result):
        raise SimulatedCrash


@pytest.fixture
def site(spark, tmp_path):
    return lambda *replica, **options: SyncHarness(spark, tmp_path, replica, **options)


def counts(result):
    return result.rows_inserted, result.rows_updated, result.rows_processed


def test_first_sync_is_full_load_and_later_syncs_are_incremental(site):
    site = site()
    first = site.sync(run(1, "A", "10:00"), run(2, "A", "10:05"))
    second = site.sync(
        run(1, "B", "10:10"), run(2, "A", "10:05"), run(3, "A", "10:12:00.250")
    )

    assert (counts(first), first.watermark_from) == ((2, 0, 2), INITIAL_WATERMARK)
    assert count_by_key_and_status(site.replica.read()) == Counter(
        [(1, "B"), (2, "A"), (3, "A")]
    )
    assert second.message == (
        "Sync completed. Run ID: 2. Rows inserted: 1. Rows updated: 1. "
        "Watermark: 2024-01-01 10:05:00 -> 2024-01-01 10:12:00.25"
    )
    assert dict(run_summary(site.control.read()).collect()) == {
        1: first.message,
        2: second.message,
    }


def test_tied_late_and_null_timestamps_are_skipped_without_replica_write(site):
    site = site(run(1), watermark="10:12")
    result = site.sync(run(4, "A", "10:12"), run(5, "A", "09:00"), run(6, "A", None))
    assert (result.succeeded, counts(result), result.watermark_to) == (
        True,
        (0, 0, 0),
        at("10:12"),
    )
    assert site.replica.version() == 1
    assert counts(site.sync(run(7, "A", "10:12:00.000001"))) == (1, 0, 1)


def test_upsert_overwrites_all_duplicates_even_with_nulls_or_older_timestamp(site):
    site = site(
        run(8, "X", "11:00"), run(8, "Y"), run(None), run(9, "gone"), watermark="10:12"
    )
    assert counts(site.sync(run(8, None, "10:30"))) == (0, 1, 2)
    assert count_by_key_and_status(site.replica.read()) == Counter(
        [(8, None), (8, None), (None, "A"), (9, "gone")]
    )


def test_watermark_in_dst_gap_is_not_shifted(site):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    site = site()
    site.sync(run(1, last_update_date=dst_gap_time))
    result = site.sync(
        *site.rows, run(2, last_update_date=dst_gap_time + timedelta(minutes=31))
    )
    assert (result.watermark_from, counts(result)) == (dst_gap_time, (1, 0, 1))


@pytest.mark.parametrize("keys", [(9, 9), (9, None)])
def test_duplicate_or_null_keys_fail_sync_without_changing_replica(site, keys):
    site = site(run(1), watermark="10:00")
    failed = site.sync(*(run(key, "B", "11:00") for key in keys))
    assert (failed.sync_status, counts(failed), failed.watermark_to) == (
        "FAILED",
        (0, 0, 0),
        None,
    )
    assert failed.message.startswith(
        "Sync failed. Run ID: 2. Error: Of the changes to run_log"
    )
    assert site.replica.version() == 1
    assert site.sync(run(9, "B", "11:00")).watermark_from == at("10:00")


def test_missing_column_is_logged_and_raises_only_when_requested(site):
    site = site()
    invalid_pair = replace(
        site.pair, source=lambda: site.pair.read_source().drop("version_nm")
    )
    assert "version_nm" in sync.sync_once(invalid_pair, site.control).error_message
    with pytest.raises(SchemaMismatch):
        sync.sync_once(invalid_pair, site.control, raise_on_error=True)
    closed_runs_df = site.control.read().where(
        "sync_end_timestamp >= sync_start_timestamp"
    )
    assert collect_row_counts(closed_runs_df, "sync_run_id", "sync_status") == Counter(
        [(1, "FAILED"), (2, "FAILED")]
    )


def test_restart_after_crash_is_idempotent(site):
    site = site(run(1), watermark="10:00")
    site.rows = [run(1, "B", "11:00"), run(2, "B", "11:00")]
    with pytest.raises(SimulatedCrash):
        sync.sync_once(site.pair, CrashingControlTable(site.control.table))
    restart = site.sync()
    assert (restart.watermark_from, counts(restart)) == (at("10:00"), (1, 1, 2))
    assert site.replica.version() == 2
    assert count_by_key_and_status(site.replica.read()) == Counter([(1, "B"), (2, "B")])
    statuses = dict(site.control.read().select("sync_run_id", "sync_status").collect())
    assert statuses == {1: "SUCCESS", 2: "RUNNING", 3: "SUCCESS"}


def test_exactly_one_concurrent_sync_merges(site):
    site, barrier = site(run(1)), threading.Barrier(3, timeout=120)

    def read_after_barrier():
        barrier.wait()
        return create_df(site.spark, [run(1, "B", "11:00"), run(2, "B", "11:00")])

    runs = sync.sync_many(
        [replace(site.pair, source=read_after_barrier)] * 3, site.control
    )
    assert sorted(result.sync_run_id for result in runs) == [1, 2, 3]
    assert sorted(map(counts, runs)) == [(0, 0, 0), (0, 0, 0), (1, 1, 2)]
    assert collect_row_counts(site.control.read(), "sync_status") == {
        ("SUCCESS",): 1,
        ("FAILED",): 2,
    }
    assert count_by_key_and_status(site.replica.read()) == Counter([(1, "B"), (2, "B")])


@pytest.mark.parametrize("closing_order", [(0, 1), (1, 0)])
def test_sync_started_after_replica_write_does_not_double_count(site, closing_order):
    site, open_runs = site(run(1)), []

    class DeferredControlTable(ControlTable):
        def close_run_success(self, attempt, result):
            open_runs.append((attempt, result))
            raise SimulatedCrash

    for rows in ([run(1, "B", "11:00"), run(2, "B", "11:00")], [run(3, "B", "12:00")]):
        site.rows += rows
        with pytest.raises(SimulatedCrash):
            sync.sync_once(site.pair, DeferredControlTable(site.control.table))
    site.control.close_run_success(*open_runs[closing_order[0]])
    with pytest.raises(TableSyncError, match="moved the watermark"):
        site.control.close_run_success(*open_runs[closing_order[1]])

    assert site.sync().watermark_to == at("12:00")
    assert site.control.read().agg(*map(F.sum, COUNTERS)).first() == (2, 1, 3)
    assert site.replica.version() == 3


def test_failing_pair_does_not_block_other_pairs(site, new_table):
    site = site()
    site.rows = [run(1, "A", "10:00")]
    failing_pair = replace(
        site.pair, spec=replace(RUN_LOG, name="other"), replica=new_table("absent")
    )
    assert [
        result.succeeded
        for result in sync.sync_many([failing_pair, site.pair], site.control)
    ] == [
        False,
        True,
    ]


def test_only_files_with_changed_keys_are_rewritten(site):
    site = site(run(1))
    first = site.replica.state()
    second = first.append(create_df(site.spark, [run(2)]).coalesce(1))
    site.sync(run(2, "B", "11:00"))
    assert (
        first.added | second.added
    ) & site.replica.state().all_files() == first.added


def test_merge_into_large_replica_prunes_unaffected_partitions(
    strained_spark, tmp_path
):
    site = SyncHarness(strained_spark, tmp_path, map(run, range(1, 2001)))
    partition_by_key(site.replica, RUN_LOG.keys)
    state = site.replica.state()
    # Add a corrupt file to a middle partition, which the sync must not read.
    (middle_partition,) = state.folders.holding(create_df(strained_spark, [run(1000)]))
    Path(site.replica.path, middle_partition, "damaged.parquet").write_text(
        "not Parquet"
    )
    assert counts(
        site.sync(*(run(key, "B", "11:00") for key in (1, 2000, 2**62)))
    ) == (1, 2, 3)


def test_bulk_merge_writes_files_with_disjoint_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    site = SyncHarness(session, tmp_path, map(run, range(1, 400, 3)))
    site.sync(*(run(key, "B", "11:00") for key in range(1, 400, 2)))
    by_file = site.replica.state().located().groupBy(FILE)
    ranges = by_file.agg(F.min(RUN_LOG.key), F.max(RUN_LOG.key)).drop(FILE).collect()
    assert len(ranges) > 4 and all(a[1] < b[0] for a, b in pairwise(sorted(ranges)))


def test_38_digit_decimal_keys_remain_distinct(strained_spark, tmp_path):
    fields = Field("id", "decimal(38,0)"), Field("at", "timestamp_ntz")

    def create_decimal_key_df(start, stop, timestamp):
        return strained_spark.range(start, stop).select(
            expr(f"{10**38 - 1000} + id").alias("id"),
            ntz_literal(at(timestamp)).alias("at"),
        )

    replica = copy_into(
        Table(strained_spark, f"{tmp_path}/wide"),
        create_decimal_key_df(0, 900, "09:00"),
        ["id"],
    )
    spec = TableSpec("wide", fields, ("id",), "at")
    control = init_control(Table(strained_spark, f"{tmp_path}/control"))
    result = sync.sync_once(
        TablePair(spec, lambda: create_decimal_key_df(899, 1000, "10:00"), replica),
        control,
    )
    assert replica.state().folders and counts(result) == (100, 1, 101)
    assert sorted(int(row.id) - 10**38 for row in replica.read().collect()) == [
        *range(-1000, 0)
    ]


def test_lossy_column_cast_fails_sync(site):
    site = site(run(1))
    double_key_df = create_df(site.spark, [run(1, "B", "11:00")]).withColumn(
        RUN_LOG.key, lit(1.7)
    )
    assert (
        "should be bigint but is double"
        in site.sync(source=lambda: double_key_df).error_message
    )
    assert site.replica.version() == 1


def test_all_sync_modes_and_restore_can_run_in_sequence(site, new_table):
    site = site()
    streamed_df = create_df(site.spark, [run(1), run(2)]).withColumn(
        "change_id", lit(5).cast("bigint")
    )
    site.replica.overwrite(streamed_df)

    def sync_with_cost(*rows, **options):
        source_df = create_df(site.spark, rows).withColumn("cost", lit(7))
        assert site.sync(source=lambda: source_df, **options).succeeded

    sync_with_cost(run(1), mark_deletes=True)
    sync_with_cost(run(1), add_columns=True)
    sync_with_cost(run(1, "B", "11:00"), run(3, "B", "11:00"))
    delete_flags = collect_row_counts(site.replica.read(), RUN_LOG.key, "is_deleted")
    assert delete_flags == Counter([(1, False), (2, True), (3, False)])

    source = new_table("source")
    restore(site.replica, source, new_table("rejects"), RUN_LOG)
    assert source.read().columns == [*RUN_LOG.columns, "cost"]
    assert collect_row_counts(source.read(), RUN_LOG.key, "cost") == Counter(
        [(1, 7), (3, 7)]
    )
    assert site.sync(source=source, add_columns=True).succeeded


def test_lookback_captures_late_rows_without_lowering_watermark(site):
    site = site(watermark="10:00")
    rows = run(1, "A", "09:00"), run(2, "A", "09:00:00.000001"), run(3, "A", "09:30")
    assert site.sync(*rows, lookback=timedelta(hours=1)).watermark_to == at("10:00")
    site.sync(lookback=timedelta(hours=1))
    assert count_by_key_and_status(site.replica.read()) == Counter([(2, "A"), (3, "A")])


def test_settle_delay_prevents_missed_writes_under_clock_skew(site):
    site = site()
    site.rows = [run(1, "fast clock", "15:00")]
    pair = replace(site.pair, settle=timedelta(minutes=1))
    sync.sync_once(pair, replace(site.control, clock=lambda: at("10:00")))
    site.rows.append(run(2, "honest", "11:00"))
    sync.sync_once(pair, replace(site.control, clock=lambda: at("15:01")))
    assert count_by_key_and_status(site.replica.read()) == Counter(
        [(1, "fast clock"), (2, "honest")]
    )


def test_soft_deletes_track_source_even_without_changed_rows(site):
    site = site(run(0), run(None), run(1), run(2), run(2, "B"))

    def count_soft_deletes():
        return collect_row_counts(
            site.replica.read().where("is_deleted"), "pipeline_run_id"
        )

    site.sync(run(1), mark_deletes=True)
    assert count_soft_deletes() == {(2,): 2}
    site.sync(run(2), mark_deletes=True)
    assert count_soft_deletes() == {(1,): 1}
    version = site.replica.version()
    site.sync(mark_deletes=True)
    assert site.replica.version() == version


def test_schema_evolution_allows_new_columns_but_rejects_drops_and_type_changes(site):
    site = site(run(1), run(2))

    def sync_with_columns(**columns):
        source_df = create_df(
            site.spark, [run(1), run(3, "A", "11:00"), run(4)]
        ).withColumns(columns)
        return site.sync(source=lambda: source_df, add_columns=True)

    assert sync_with_columns(Cost=lit(5)).succeeded
    costs = collect_row_counts(site.replica.read(), "pipeline_run_id", "cost")
    assert costs == Counter([(1, 5), (2, None), (3, 5)])
    assert "cost should be int but is missing" in sync_with_columns().error_message
    assert (
        "cost should be int but is string"
        in sync_with_columns(cost=lit("5")).error_message
    )

    updates_df = create_df(site.spark, [run(3, "B", "12:00")]).selectExpr(
        "*", "6 AS cost", "0 AS unwanted"
    )
    site.sync(source=lambda: updates_df)
    assert site.replica.read().where("pipeline_run_id = 3").first()[
        len(RUN_LOG.fields) :
    ] == (6,)


def test_batches_keep_equal_timestamps_together_and_resume_after_last_success(site):
    site = site()
    timestamps = [
        "01:00",
        "02:00",
        "03:00",
        "03:00",
        "03:00",
        "03:00",
        "04:00",
        "05:00",
    ]
    site.rows = [run(key, "A", timestamp) for key, timestamp in enumerate(timestamps)]

    def read_flaky_source():
        if site.replica.read().count() == 2:
            raise OSError("source unreachable")
        return site.pair.read_source()

    flaky_pair = replace(site.pair, source=read_flaky_source)
    interrupted_runs = sync.sync_in_batches(flaky_pair, site.control, batches=4)
    assert {n: result.sync_status for n, result in interrupted_runs.items()} == {
        1: "SUCCESS",
        3: "FAILED",
    }
    resumed_runs = sync.sync_in_batches(site.pair, site.control, batches=4)
    assert list(map(counts, resumed_runs.values())) == [(4, 0, 4), (2, 0, 2)]


def test_suspended_task_logs_nothing_and_resumes_from_watermark(site):
    site = site()

    def generate_ticks():
        for hour in range(1, 4):
            site.rows.append(run(hour, "A", f"0{hour}:00"))
            yield

    runs = sync.sync_on_schedule(
        site.pair, site.control, generate_ticks(), lambda: len(site.rows) == 2
    )
    assert [(result.sync_run_id, result.rows_inserted) for result in runs] == [
        (1, 1),
        (2, 2),
    ]


def test_control_table_is_replaced_only_when_requested(site):
    site = site(run(1), watermark="10:00")
    assert init_control(site.control.table).read().count() == 1
    assert (
        init_control(site.control.table, replace=True).read().columns
        == SYNC_CONTROL.columns
    )
    full_load = site.sync(run(2, "A", "09:00"))
    assert (full_load.sync_run_id, full_load.watermark_from) == (1, INITIAL_WATERMARK)
    assert counts(full_load) == (1, 0, 1)
    assert site.replica.read().count() == 2
    init_control(site.control.table, replace=True)
    assert counts(site.sync(*site.rows, run(3, "A", "08:00"))) == (1, 1, 2)


def test_rows_move_between_daily_partitions_without_rewriting_others(site):
    def make_run_on_day(key, day, timestamp=None):
        return run(
            key, "A", timestamp, pipeline_start_dt=day and datetime(2024, 1, day)
        )

    partition_spec = PartitionSpec.daily("pipeline_start_dt", "start_date")
    site = site(
        make_run_on_day(1, 1),
        make_run_on_day(2, 2),
        make_run_on_day(3, 3),
        make_run_on_day(4, None),
        days=partition_spec,
    )
    root = Path(site.replica.path)
    original_files = set(root.glob("start_date=*/*.parquet"))
    site.sync(make_run_on_day(1, 2, "11:00"))

    removed_files = original_files - set(root.glob("start_date=*/*.parquet"))
    assert {path.parent.name for path in removed_files} == {"start_date=2024-01-01"}
    assert len(list(root.glob("start_date=*"))) == 3
    actual = collect_row_counts(
        site.spark.read.parquet(str(root)), "pipeline_run_id", "start_date"
    )
    jan_2, jan_3 = date(2024, 1, 2), date(2024, 1, 3)
    assert actual == Counter([(1, jan_2), (2, jan_2), (3, jan_3), (4, None)])


def test_summary_refresh_handles_rows_that_change_group(strained_spark, tmp_path):
    rows = run(1, "A", "01:00"), run(2, "A", "02:00"), run(3, "B", "03:00")
    site = SyncHarness(strained_spark, tmp_path, rows)
    summary = Table(strained_spark, f"{tmp_path}/sums")
    refresh_summary(site.replica, summary)
    site.sync(run(2, "C", "11:00"))
    site.sync(run(3, None, "12:00"))
    refresh_summary(site.replica, summary)
    assert collect_row_counts(summary.read()) == collect_row_counts(
        summarise(site.replica.read())
    )
    assert (None, 1, "A", 1, 0, at("01:00")) in collect_row_counts(summary.read())


def test_rollback_restores_each_duplicate_once_and_next_sync_replays_changes(site):
    site = site(run(1, "X"), run(1, None))
    site.sync(run(2, "A", "10:00"))
    expected = collect_row_counts(site.replica.read())
    bad_run = site.sync(run(1, "bad", "11:00"))
    site.sync(run(1, "bad", "11:00"), run(3, "B", "12:00"))

    roll_back(site.replica, site.control, RUN_LOG, bad_run.sync_run_id)
    assert collect_row_counts(site.replica.read()) == expected
    logged_runs = collect_row_counts(
        site.control.read(), "sync_status", "rows_processed"
    )
    assert logged_runs == Counter(
        [("SUCCESS", 1), ("ROLLED_BACK", 2), ("ROLLED_BACK", 1)]
    )
    assert counts(site.sync()) == (1, 1, 3)
    roll_back(site.replica, site.control, RUN_LOG, bad_run.sync_run_id)
    assert site.control.watermark(RUN_LOG.name) == at("12:00")
    roll_back(site.replica, site.control, RUN_LOG, 1)
    assert count_by_key_and_status(site.replica.read()) == Counter(
        [(1, "X"), (1, None)]
    )


@pytest.mark.parametrize(
    ("run_id", "complaint"), [(1, "no longer has"), (9, "not a successful")]
)
def test_rollback_rejects_irreversible_or_unknown_run(site, run_id, complaint):
    site = site()
    site.control.audited(RUN_LOG.name, lambda _: MergeResult(5, 0, 5, at("09:00")))
    site.sync(run(1, "A", "10:00"))
    versions = site.replica.version(), site.control.table.version()
    with pytest.raises(TableSyncError, match=complaint):
        roll_back(site.replica, site.control, RUN_LOG, run_id)
    assert (site.replica.version(), site.control.table.version()) == versions


def test_scheduler_picks_up_interval_changes(monkeypatch):
    sleep_calls, minutes = [], iter([1, 5, 0])
    monkeypatch.setattr(
        sync, "time", SimpleNamespace(monotonic=lambda: 0, sleep=sleep_calls.append)
    )
    assert len(list(sync.every(lambda: timedelta(minutes=next(minutes))))) == 3
    assert sleep_calls == [60, 300]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(1, 6), max_size=5), min_size=2, max_size=4))
def test_replica_matches_source_with_increasing_timestamps(
    strained_spark, tmp_path_factory, polls
):
    site = SyncHarness(strained_spark, tmp_path_factory.mktemp("site"))
    source = {}
    clock = at("00:00")
    watermark = INITIAL_WATERMARK
    for written_keys in polls:
        existing_keys = set(source)
        for key in written_keys:
            clock += timedelta(microseconds=1)
            source[key] = run(key, str(clock), last_update_date=clock)
        result = site.sync(*source.values())
        changed_keys = set(written_keys)
        assert counts(result) == (
            len(changed_keys - existing_keys),
            len(changed_keys & existing_keys),
            len(changed_keys),
        )
        assert watermark == result.watermark_from <= result.watermark_to
        watermark = result.watermark_to
    assert collect_row_counts(site.replica.read()) == collect_row_counts(
        create_df(strained_spark, source.values())
    )
