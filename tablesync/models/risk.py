"""Predict the failure risk of sync attempts and job runs from features known at start time."""

import math
from collections.abc import Sequence
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    translate,
    trim,
)

from tablesync.functions.wallclock import ntz_literal
from tablesync.models.effects import LOG_ODDS, apply_effects, fit_effects
from tablesync.operators.audits import order_attempts
from tablesync.operators.capture import has_status
from tablesync.operators.ordered import nearest_non_null
from tablesync.schemas import FAILED, SUCCESS

_PRIOR_ROWS = 30

# Ordered from general to specific, so an unseen job or table falls back to its group's risk.
_SYNC_FACTORS = (["last_failed"], ["last_failed", "table_name"])
_RUN_FACTORS = (
    ["day_part"],
    ["domain_id"],
    ["provider_source_id"],
    ["pipeline_id"],
    ["pipeline_id", "version_nm"],
)


def predict_sync_failures(control_df: DataFrame, trained_until: datetime) -> DataFrame:
    """Score attempts from ``trained_until`` onward by their table and its previous outcome.

    Faults tend to persist, so an attempt after a failure is far more likely to fail. The size of
    that effect and each table's base failure rate are learned from earlier attempts only.
    """

    def add_previous_outcome(df: DataFrame) -> DataFrame:
        return (
            order_attempts(df)
            .looking_back(last_failed=nearest_non_null(col("failed")))
            .rows
        )

    start = col("sync_start_timestamp")
    is_training = start < ntz_literal(trained_until)
    attempts_df = control_df.where(
        has_status(SUCCESS, FAILED) & start.isNotNull()
    ).select("sync_run_id", "table_name", start, has_status(FAILED).alias("failed"))
    train_df = add_previous_outcome(attempts_df.where(is_training))
    scored_df = _with_failure_risk(
        add_previous_outcome(attempts_df).where(~is_training), train_df, _SYNC_FACTORS
    )
    return scored_df.select("sync_run_id", "table_name", "failed", "risk")


def predict_run_failures(runs_df: DataFrame, trained_until: datetime) -> DataFrame:
    """Score finished runs from ``trained_until`` onward, training only on earlier runs."""
    start = col("pipeline_start_dt")
    is_training = start < ntz_literal(trained_until)
    status = translate(trim("pipeline_run_status"), ascii_lowercase, ascii_uppercase)
    finished_df = runs_df.where(status.isin(SUCCESS, FAILED)).withColumns(
        {"failed": status == FAILED, "day_part": floor(hour(start) / 3)}
    )
    scored_df = _with_failure_risk(
        finished_df.where(~is_training), finished_df.where(is_training), _RUN_FACTORS
    )
    return scored_df.select("pipeline_run_id", "pipeline_id", "failed", "risk")


def _with_failure_risk(
    df: DataFrame, train_df: DataFrame, factors: Sequence[Sequence[str]]
) -> DataFrame:
    row_count, failure_count = train_df.agg(count("*"), count_if("failed")).first()
    base_log_odds = lit(math.log((failure_count + 1) / (row_count - failure_count + 1)))
    labelled_df = train_df.withColumns(
        {"score": base_log_odds, "target": col("failed").cast("int")}
    )
    fitted_effects = fit_effects(labelled_df, factors, LOG_ODDS, _PRIOR_ROWS)
    scored_df = apply_effects(df.withColumn("score", base_log_odds), fitted_effects)
    return scored_df.withColumn("risk", LOG_ODDS.to_mean(col("score")))
