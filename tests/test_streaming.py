"""Tests for streaming queries: restarts, out-of-order input and micro-batch replay."""

import json
from datetime import timedelta
from itertools import count

import pytest

from tablesync import Table, init_control, schemas
from tablesync.schemas import RUN_LOG
from tablesync.sources.feeds import read_feed
from tablesync.streaming import events, requests, writes
from tablesync.streaming.replication import sync_stream
from tablesync.streaming.sinks import StreamOptions
from tests.support import (
    at,
    attempt,
    request,
    run,
    write_parquet,
    count_by_key_and_status,
    write,
)


@pytest.fixture
def new_table(strained_spark, tmp_path):
    """Return a factory for tables that use file-level rewrites, as large tables do."""
    return lambda name: Table(strained_spark, str(tmp_path / name))


def entry(entry_id, run_id, status, written_at, **overrides):
    return attempt(
        run_id, status, entry_id=entry_id, written_at=at(written_at), **overrides
    )


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, new_table):
    replica = new_table("replica").create_empty(RUN_LOG.ddl)
    change = write(1, "10:00", run(1, "A", "10:00"))
    write_parquet([change], tmp_path / "in/1.parquet", schemas.RUN_LOG_CHANGES)
    feed_df = read_feed(spark, str(tmp_path / "in"), schemas.RUN_LOG_CHANGES)
    options = StreamOptions(str(tmp_path / "progress"), timedelta(milliseconds=200))
    query = sync_stream(
        feed_df, replica, init_control(new_table("control")), RUN_LOG, options
    )
    try:
        query.processAllAvailable()
        assert query.isActive and count_by_key_and_status(replica.read()) == {
            (1, "A"): 1
        }
    finally:
        query.stop()
