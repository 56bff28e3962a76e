"""Compare plans with their reference SQL on typical, edge-case and empty datasets."""

import importlib
import importlib.util

import pytest

from tablesync.plans import (
    monitoring,
    reconciling,
    reconciling_sql,
    syncing,
    syncing_sql,
)
from tablesync.plans.catalog import all_plans
from tests.hostile import write_empty_tables, write_hostile_tables
from tests.support import (
    Result,
    assert_matches_sql,
    run_plans_concurrently,
    fetch_sql_rows,
)


def _get_reference_sql(plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{plan.__name__.upper()}_SQL", None
        )
    return None


PLANS = {name: plan for name, plan in all_plans().items() if _get_reference_sql(plan)}


@pytest.fixture(scope="module", params=["sf0.01", "hostile", "empty"])
def setting(request, spark, strained_spark, data_root, tmp_path_factory):
    """Return the Spark session and data directory for each dataset."""
    if request.param == "hostile":
        return strained_spark, str(
            write_hostile_tables(tmp_path_factory.mktemp("hostile"))
        )
    if request.param == "empty":
        return spark, str(write_empty_tables(tmp_path_factory.mktemp("empty")))
    return spark, str(data_root / request.param)


@pytest.fixture(scope="module")
def results(request, setting):
    """Run the plans selected in this pytest session and return their futures by name."""
    callspecs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    selected = {callspec.params.get("name") for callspec in callspecs}
    return run_plans_concurrently(
        {name: PLANS[name] for name in PLANS if name in selected}, *setting
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_reference_sql(name, results, setting):
    assert_matches_sql(
        results[name].result(), _get_reference_sql(PLANS[name]), setting[1]
    )


def test_audit_trail_matches_reference_sql_excluding_sync_timestamps(setting):
    audit_df = syncing.sync_audit_trail(*setting)
    actual = Result(audit_df.drop("sync_start_timestamp", "sync_end_timestamp"))
    assert_matches_sql(
        actual, syncing_sql.AUDIT_TRAIL_WITHOUT_CLOCK_TIMES_SQL, setting[1]
    )
    assert audit_df.where("sync_start_timestamp <= sync_end_timestamp").count() == 2


def test_digests_match_if_and_only_if_rows_match(setting):
    digests_df = reconciling.reconcile_daily_digests(*setting)
    actual = Result(digests_df.drop("source_digest", "replica_digest"))
    assert_matches_sql(actual, reconciling_sql.DAILY_AGREEMENT_SQL, setting[1])
    for row in digests_df.collect():
        assert (row.source_digest == row.replica_digest) == row.in_sync
        assert len(row.source_digest or "") == (64 if row.source_rows else 0)
        assert len(row.replica_digest or "") == (64 if row.replica_rows else 0)


@pytest.mark.parametrize(
    "plan",
    [
        monitoring.recent_runs,
        monitoring.run_history,
        monitoring.runs_since,
        monitoring.failed_runs,
        monitoring.daily_stats,
    ],
)
def test_reports_are_sorted_newest_first(plan, spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = [row[0] for row in fetch_sql_rows(_get_reference_sql(plan), data_dir)]
    assert [row[0] for row in plan(spark, data_dir).collect()] == expected
