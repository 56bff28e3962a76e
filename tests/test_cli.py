"""End-to-end CLI tests covering the deployment lifecycle."""

import json
from collections import Counter

import pytest

from tablesync import TableSpec, schemas
from tablesync.cli import main
from tablesync.sources.table_set import TableSet
from tests.support import (
    at,
    collect_row_counts,
    request,
    run,
    write_parquet,
    count_by_key_and_status,
    write,
)


@pytest.fixture
def site(spark, tmp_path):
    return TableSet(spark, str(tmp_path / "site"))


@pytest.fixture
def call(site, capsys):
    def run_cli(command, *args, status=0):
        assert main([command, site.folder, *map(str, args)]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_install_load_sync_report_and_restore(call, site, tmp_path):
    legacy_path = write_parquet(
        [run(0), run(1, "A", "10:00")], tmp_path / "legacy.parquet"
    )
    insert_request = request(1, json.dumps(run(2, "B", "11:00"), default=str))
    requests_path = write_parquet(
        [insert_request], tmp_path / "requests.parquet", schemas.INSERT_REQUESTS
    )

    assert "Run ID: 1. Rows inserted: 0. Rows updated: 1." in call(
        "install", "--legacy", legacy_path
    )
    assert "Rows inserted: 1" in call("load", "--requests", requests_path)
    assert "missing" in call("query", "reconcile_rows")
    call("query", "sync_once")
    assert "Run ID: 2. Rows inserted: 1." in call("sync")
    assert "Run ID: 2. Rows inserted: 1." in call("query", "run_summary")
    assert "SUCCESS" in call("query", "runs_since")
    assert "started" in call("query", "sync_health")
    assert "There is no table" in call("query", "stamp_reliability", status=1)

    for command in ("restore", "repair", "deduplicate", "upkeep"):
        call(command)
    expected = Counter([(1, "A"), (2, "B")])
    assert (
        count_by_key_and_status(site.scan("run_log"))
        == count_by_key_and_status(site.scan("run_log_replica"))
        == expected
    )
    assert "Another job has written" in call("rollback", 2, status=1)


def test_query_rejects_unused_spec_option(site):
    with pytest.raises(SystemExit):
        main(["query", site.folder, "daily_stats", "--spec", "prices.json"])


def test_stream_and_rewind(call, site, tmp_path):
    changes = [
        write(1, "10:00", run(1, "A", "10:00")),
        write(2, "11:00", run(1, "B", "11:00")),
    ]
    write_parquet(changes, tmp_path / "feed/1.parquet", schemas.RUN_LOG_CHANGES)
    call("init")
    call("stream", "--feed", tmp_path / "feed", "--catch-up")
    call(
        "rewind",
        "--feed",
        tmp_path / "feed",
        "--moment",
        at("10:30"),
        "--into",
        "earlier",
    )
    assert count_by_key_and_status(site.scan("run_log_replica")) == {(1, "B"): 1}
    assert count_by_key_and_status(site.scan("earlier")) == {(1, "A"): 1}


def test_syncs_custom_table_and_skips_scheduled_runs_while_suspended(
    call, site, tmp_path
):
    spec_dict = {
        "name": "prices",
        "fields": [
            {"name": "sku", "type": "string"},
            {"name": "changed", "type": "timestamp_ntz"},
        ],
        "keys": ["sku"],
        "stamp": "changed",
    }
    (tmp_path / "prices.json").write_text(json.dumps(spec_dict))
    spec_args = "--spec", tmp_path / "prices.json"
    rows = [{"sku": "a", "changed": at("10:00")}]
    source_path = write_parquet(
        rows, tmp_path / "prices.parquet", TableSpec.from_dict(spec_dict)
    )
    wrong_schema_path = write_parquet([], tmp_path / "runs.parquet")

    assert "no table" in call("sync", *spec_args, "--source", source_path, status=1)
    call("init", *spec_args)
    call("task", *spec_args, "--suspend", "--schedule-minutes", 0)
    assert call("sync", *spec_args, "--source", source_path, "--scheduled") == ""
    assert "Sync failed. Run ID: 1." in call(
        "sync", *spec_args, "--source", wrong_schema_path, status=1
    )
    assert "Sync completed. Run ID: 2." in call(
        "sync", *spec_args, "--source", source_path, "--batches", 2
    )
    assert "schedule_minutes=0, task_state='started'" in call(
        "task", *spec_args, "--resume"
    )
    assert "Sync completed. Run ID: 3." in call(
        "sync", *spec_args, "--source", source_path, "--scheduled"
    )
    assert collect_row_counts(site.scan("prices_replica")) == {("a", at("10:00")): 1}


def test_watch_creates_alert_and_incident_for_failed_sync(call, site):
    call("init")
    call("task", "--owner-team", "ops")
    output = call("sync", status=1)
    call("watch", "--catch-up")
    assert collect_row_counts(site.scan("alerts"), "owner_team", "message") == {
        ("ops", output.strip()): 1
    }
    assert collect_row_counts(site.scan("incidents"), "failures") == {(1,): 1}
    assert collect_row_counts(
        site.scan("daily_stats"), "total_runs", "failed_count"
    ) == {(1, 1): 1}
    assert site.scan("overdue_runs").where("finding = 'unclosed'").isEmpty()
