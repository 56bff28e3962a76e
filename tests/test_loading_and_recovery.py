"""Tests for table load, restore and repair jobs, including rejected-row handling."""

import json
from collections import Counter

import pytest

from tablesync import ConstraintViolation, ControlTable, Table, TableSyncError
from tablesync.jobs import loading, recovery, repair
from tablesync.jobs.arranging import import_parquet
from tablesync.schemas import INSERT_REQUESTS, RUN_LOG, RUN_LOG_CHANGES, SYNC_CONTROL
from tests.support import (
    at,
    attempt,
    collect_row_counts,
    create_df,
    request,
    run,
    write_parquet,
    count_by_key_and_status,
    write,
)

UNCONSTRAINED_ROWS = [
    run(0),
    run(0),
    run(None),
    run(1, "A", "10:00", calendar_fl="🛑"),
    run(2, "A", "10:00"),
    run(2, "A", "10:00"),
    run(3, "A"),
    run(3, "a"),
    run(4, domain_id=None),
    run(5, calendar_fl="Y "),
]
EXPECTED_LOADED = Counter([(1, "A"), (2, "A")])
EXPECTED_REJECTED = Counter(
    [(3, "unique"), (3, "unique"), (4, "not_null"), (5, "max_length")]
)


@pytest.fixture
def legacy(tmp_path):
    return write_parquet(UNCONSTRAINED_ROWS, tmp_path / "legacy.parquet")


@pytest.fixture
def tables(new_table):
    """Return handles for the source, replica and rejects tables."""
    return new_table("source"), new_table("replica"), new_table("rejects")


def test_install_loads_valid_rows_and_counts_them_as_updates(legacy, tables, new_table):
    source, replica, rejects = tables
    control = ControlTable(new_table("control"))
    result = loading.install(legacy, *tables, control, RUN_LOG)
    assert (result.rows_inserted, result.rows_updated, result.rows_processed) == (
        0,
        2,
        3,
    )
    assert count_by_key_and_status(source.read()) == EXPECTED_LOADED
    assert (
        collect_row_counts(rejects.read(), "pipeline_run_id", "reason")
        == EXPECTED_REJECTED
    )
    assert collect_row_counts(replica.read()) == collect_row_counts(
        create_df(source.spark, UNCONSTRAINED_ROWS)
    )
    assert loading.install(legacy, *tables, control, RUN_LOG).rows_processed == 0


def test_strict_bootstrap_aborts_and_non_strict_retry_succeeds_only_once(
    legacy, tables
):
    with pytest.raises(ConstraintViolation, match="refuses 4 rows"):
        loading.bootstrap(legacy, *tables, RUN_LOG, strict=True)
    assert not tables[0].exists()
    loading.bootstrap(legacy, *tables, RUN_LOG)
    with pytest.raises(TableSyncError, match="already"):
        loading.bootstrap(legacy, *tables, RUN_LOG)


def test_restore_overwrites_source_without_modifying_replica(spark, legacy, tables):
    source, replica, rejects = tables
    import_parquet(replica, legacy, RUN_LOG.keys)
    source.create(create_df(spark, [run(1, "stale"), run(99)]))
    with pytest.raises(ConstraintViolation):
        recovery.restore(replica, source, rejects, RUN_LOG, strict=True)
    assert source.version() == 1

    for _ in range(2):
        recovery.restore(replica, source, rejects, RUN_LOG)
        assert count_by_key_and_status(source.read()) == EXPECTED_LOADED
        assert (
            collect_row_counts(rejects.read(), "pipeline_run_id", "reason")
            == EXPECTED_REJECTED
        )
    assert replica.version() == 1


@pytest.mark.parametrize(
    "spelling", ["{}", "file://{}/", "{}/../replica", "{}/inside", "{}/.."]
)
def test_restore_rejects_target_path_overlapping_replica(
    spark, legacy, tables, spelling
):
    _, replica, rejects = tables
    overlapping_target = Table(
        spark, spelling.format(import_parquet(replica, legacy, RUN_LOG.keys).path)
    )
    with pytest.raises(TableSyncError, match="would write to the replica"):
        recovery.restore(replica, overlapping_target, rejects, RUN_LOG)


def test_roll_forward_prefers_changes_committed_after_watermark(
    spark, legacy, tables, tmp_path
):
    source, replica, rejects = tables
    changes = [
        write(1, "10:00", run(1, "synced already")),
        write(3, "10:01", run(3, "last", "01:00")),
        write(2, "10:02", run(3, "not last", "23:00")),
        write(4, "10:03", run(2, calendar_fl="too long")),
    ]
    feed_path = write_parquet(changes, tmp_path / "feed.parquet", RUN_LOG_CHANGES)
    control_df = create_df(
        spark, [attempt(1, "SUCCESS", watermark_to=at("10:00"))], SYNC_CONTROL
    )
    import_parquet(replica, legacy, RUN_LOG.keys)
    recovery.restore_and_roll_forward(
        replica, feed_path, control_df, source, rejects, RUN_LOG
    )
    restored_counts = collect_row_counts(
        source.read(), "pipeline_run_id", "pipeline_run_status", "origin"
    )
    assert restored_counts == Counter([(1, "A", "replica"), (3, "last", "feed")])
    assert collect_row_counts(rejects.read(), "pipeline_run_id") == Counter(
        [(2,), (4,), (5,)]
    )


def test_point_in_time_restore_requires_new_location(new_table, tmp_path):
    changes = [
        write(1, "10:00", run(1, "then")),
        write(2, "10:00:00.000001", run(1, "later")),
    ]
    feed_path = write_parquet(changes, tmp_path / "feed.parquet", RUN_LOG_CHANGES)
    target = new_table("restored")
    recovery.restore_point_in_time(feed_path, target, RUN_LOG, at("10:00"))
    with pytest.raises(TableSyncError, match="already"):
        recovery.restore_point_in_time(feed_path, target, RUN_LOG, at("11:00"))
    assert count_by_key_and_status(target.read()) == {(1, "then"): 1}


def test_each_new_key_is_loaded_from_its_first_valid_request(spark, tables):
    source, _, rejects = tables
    source.create(create_df(spark, [run(1, "old")]))
    payloads = [
        run(1, "new"),
        run(2, domain_id=None),
        run(2, "first"),
        run(2, "second"),
        [],
    ]
    request_rows = [
        request(request_id, json.dumps(payload))
        for request_id, payload in enumerate(payloads)
    ]
    requests_df = create_df(spark, request_rows * 2, INSERT_REQUESTS)

    assert count_by_key_and_status(
        loading.load_requests(requests_df, source, rejects, RUN_LOG)
    ) == {(2, "first"): 1}
    assert dict(rejects.read().select("request_id", "reason").collect()) == {
        0: "key_exists",
        1: "not_null",
        3: "key_repeated",
        4: "unreadable",
    }
    assert loading.load_requests(requests_df, source, rejects, RUN_LOG).isEmpty()
    assert count_by_key_and_status(source.read()) == Counter([(1, "old"), (2, "first")])


def test_deduplication_records_all_removed_rows(legacy, new_table):
    replica = import_parquet(new_table("replica"), legacy, RUN_LOG.keys)
    removed = new_table("removed")
    for _ in range(2):
        repair.deduplicate_replica(replica, removed, RUN_LOG)
    assert count_by_key_and_status(replica.read()) == Counter(
        [(1, "A"), (2, "A"), (3, "a"), (4, "A"), (5, "A")]
    )
    removed_counts = collect_row_counts(
        removed.read(), "pipeline_run_id", "pipeline_run_status", "removed_copies"
    )
    assert removed_counts == Counter(
        [(0, "A", 2), (None, "A", 1), (2, "A", 1), (3, "A", 1)]
    )


def test_repair_is_idempotent(spark, legacy, new_table):
    replica = import_parquet(new_table("replica"), legacy, RUN_LOG.keys)
    source_df = create_df(
        spark, [UNCONSTRAINED_ROWS[3], UNCONSTRAINED_ROWS[4], run(4), run(6)]
    )
    repair_log_df = repair.repair_replica(source_df, replica, RUN_LOG)
    assert dict(repair_log_df.collect()) == {
        1: "none",
        2: "collapsed",
        4: "updated",
        6: "inserted",
    }
    assert collect_row_counts(
        repair.repair_replica(source_df, replica, RUN_LOG), "repair"
    ) == {("none",): 4}
    assert replica.version() == 2
