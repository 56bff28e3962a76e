"""Tests for report physical plans: column pruning, narrow shuffles and no Cartesian joins."""

import inspect
import re

import pytest

from tablesync.plans import (
    audits,
    estimates,
    history,
    monitoring,
    previews,
    reconciling,
)
from tablesync.plans.catalog import all_plans

_MODULES = audits, estimates, history, monitoring, previews, reconciling
REPORTS = {
    name: plan
    for name, plan in all_plans().items()
    if inspect.getmodule(plan) in _MODULES
}


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(
    strained_spark, folder, explained, report
):
    plan = explained(REPORTS[report](strained_spark, folder))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan)


def test_merge_metrics_reads_only_keys_and_timestamps(spark, folder, explained):
    assert "pipeline_run_status" not in explained(previews.merge_metrics(spark, folder))


def test_recent_runs_avoids_global_sort(spark, folder, explained):
    assert "TakeOrderedAndProject" in explained(monitoring.recent_runs(spark, folder))


@pytest.mark.parametrize(
    "report",
    [
        "failover_loss_report",
        "missed_changes",
        "reconcile_key_ranges",
        "sampled_reconciliation",
    ],
)
def test_comparisons_do_not_shuffle_full_rows(
    strained_spark, folder, explained, report
):
    plan = explained(REPORTS[report](strained_spark, folder))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "pipeline_exception_desc" in columns for columns in shuffle_inputs
    )
