"""Verify that approximate statistics match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tablesync.plans import estimates, reconciling, reconciling_sql
from tablesync.schemas import INITIAL_WATERMARK, RUN_LOG
from tests.hostile import write_empty_tables, write_hostile_tables
from tests.support import fetch_sql_rows


@pytest.fixture(scope="module", params=["sf0.1", "hostile", "empty"])
def folder(request, data_root, tmp_path_factory):
    writers = {"hostile": write_hostile_tables, "empty": write_empty_tables}
    if request.param in writers:
        return str(writers[request.param](tmp_path_factory.mktemp(request.param)))
    return str(data_root / request.param)


def read_column_values(data_dir, table, *column_names):
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(column_names)
    ).to_pydict()
    return list(zip(*(columns[name] for name in column_names)))


def assert_is_quantile(estimate, sorted_values, quantile, error):
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + error) * len(sorted_values) and upper_rank >= (
        quantile - error
    ) * len(sorted_values)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


def test_lag_percentiles(spark, folder):
    lags_by_writer = defaultdict(list)
    columns = "change_id", "last_updated_by", "committed_at", "last_update_date"
    for _, writer, committed_at, updated_at in set(
        read_column_values(folder, "run_log_changes", *columns)
    ):
        if updated_at is not None:
            lags_by_writer[writer].append(
                (committed_at - updated_at) // committed_at.resolution
            )

    rows = estimates.approx_lag_percentiles(spark, folder).collect()
    assert {row[0]: row.writes for row in rows} == {
        key: len(lags) for key, lags in lags_by_writer.items()
    }
    for row in rows:
        for estimate, quantile in zip(row[2:], (0.5, 0.95, 0.99)):
            assert_is_quantile(
                estimate, sorted(lags_by_writer[row[0]]), quantile, error=0.002
            )


def test_changed_keys(spark, folder):
    keys_by_day = defaultdict(set)
    for committed_at, key in read_column_values(
        folder, "run_log_changes", "committed_at", RUN_LOG.key
    ):
        keys_by_day[committed_at.date()].add(key)

    def get_trailing_week_keys(end_date):
        return set().union(
            *(keys_by_day[day] for day in keys_by_day if 0 <= (end_date - day).days < 7)
        )

    assert sorted(
        map(tuple, estimates.approx_changed_keys(spark, folder).collect())
    ) == [
        (
            day,
            approx_count(len(keys_by_day[day])),
            approx_count(len(get_trailing_week_keys(day))),
        )
        for day in sorted(keys_by_day)
    ]


def test_hot_jobs(spark, folder):
    job_counts = Counter(
        job for (job,) in read_column_values(folder, "run_log_changes", "pipeline_id")
    )
    assert set(estimates.approx_hot_jobs(spark, folder).collect()) == {
        (job, count, job_counts.total())
        for job, count in job_counts.items()
        if 200 * count >= job_counts.total()
    }


def test_batch_boundaries(spark, folder):
    values = read_column_values(folder, "run_log", RUN_LOG.stamp)
    timestamps = sorted(
        timestamp
        for (timestamp,) in values
        if timestamp and timestamp > INITIAL_WATERMARK
    )
    rows = sorted(estimates.approx_batch_boundaries(spark, folder).collect())
    assert [row.batch_no for row in rows] == (list(range(1, 17)) if timestamps else [])
    assert sum(row.n_rows for row in rows) == len(timestamps)
    previous_high = INITIAL_WATERMARK
    for batch_no, low, high, row_count in rows:
        assert_is_quantile(high, timestamps, batch_no / 16, error=0.005)
        assert (low, row_count) == (
            previous_high,
            bisect_right(timestamps, high) - bisect_right(timestamps, low),
        )
        previous_high = high


def test_column_profile(spark, folder):
    rows = estimates.approx_column_profile(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 42
    for table, column, *stats in rows:
        values = [value for (value,) in read_column_values(folder, table, column)]
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        distinct_count = approx_count(len(set(values) - {None}))
        assert stats == [len(values), values.count(None), max_length, distinct_count]


def test_sampled_reconciliation(spark, folder):
    exact_rows = fetch_sql_rows(reconciling_sql.EXACT_UNMATCHED_SHARES_SQL, folder)
    rows = sorted(reconciling.sampled_reconciliation(spark, folder).collect())
    assert rows == sorted(reconciling.sampled_reconciliation(spark, folder).collect())
    for row, (domain_id, row_count, unmatched_share) in zip(
        rows, sorted(exact_rows), strict=True
    ):
        assert (row.domain_id, row.source_rows) == (domain_id, row_count)
        assert abs(row.sampled_rows - row_count / 10) <= 1.5 * math.sqrt(row_count) + 3
        if row.sampled_rows:
            assert abs(row.unmatched_share - unmatched_share) <= 2.5 / math.sqrt(
                row.sampled_rows
            )
        else:
            assert row.unmatched_share is None
