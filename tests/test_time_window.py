"""Tests that time windows prune row groups without dropping matching rows."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tablesync import Field, Table, TablePair, TableSpec, init_control, sync_once
from tablesync.jobs.arranging import import_parquet
from tablesync.plans import monitoring, previews, syncing
from tablesync.plans.dataset import Dataset
from tablesync.schemas import RUN_LOG, SYNC_CONTROL
from tablesync.sources.time_window import TimeWindow, scan_parquet
from tests.support import create_arrow_table, attempt, run, write_parquet

START = datetime(2024, 1, 1)
TICKS_SPEC = TableSpec(
    "ticks", (Field("id", "bigint"), Field("at", "timestamp_ntz")), ("id",), "at"
)


def write_ticks(path, name="at", stored_as=pa.timestamp("us"), start=START, **options):
    """Write 1,000 rows one minute apart in ten row groups. The first row has a null timestamp."""
    timestamps = [None] + [
        start + timedelta(minutes=offset) for offset in range(1, 1000)
    ]
    table = pa.table({"id": range(1000), name: pa.array(timestamps).cast(stored_as)})
    pq.write_table(table, path, row_group_size=100, **options)
    return str(path)


def make_minute_window(first_minute, last_minute, start=START, **options):
    bounds = (
        start + timedelta(minutes=offset) for offset in (first_minute, last_minute)
    )
    return TimeWindow("at", *bounds, **options)


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("name", ["at", "AT"])
@pytest.mark.parametrize("unit", ["us", "ms"])
def test_reads_only_row_groups_overlapping_window(spark, tmp_path, name, unit):
    path = write_ticks(tmp_path / "t.parquet", name, pa.timestamp(unit))
    window = make_minute_window(299, 400)
    assert ids(scan_parquet(spark, path, window)) == list(range(200, 500))
    imported_table = import_parquet(
        Table(spark, str(tmp_path)), str(tmp_path), TICKS_SPEC.keys
    )
    assert ids(imported_table.read(window)) == list(range(200, 500))


def test_additional_filter_does_not_override_window_pushdown(spark, tmp_path):
    df = scan_parquet(
        spark, write_ticks(tmp_path / "t.parquet"), make_minute_window(299, 400)
    )
    assert ids(df.where("id IS NOT NULL AND id < 900")) == list(range(200, 500))


def test_null_timestamps_are_read_when_requested(spark, tmp_path):
    path = write_ticks(tmp_path / "t.parquet")
    window = make_minute_window(950, 950, with_nulls=True)
    assert ids(scan_parquet(spark, path, window)) == [*range(100), *range(900, 1000)]


@pytest.mark.parametrize("start", [datetime(1, 1, 1), datetime(1969, 12, 31, 19)])
def test_finds_timestamps_before_and_around_unix_epoch(spark, tmp_path, start):
    path = write_ticks(tmp_path / "t.parquet", start=start)
    assert set(ids(scan_parquet(spark, path, make_minute_window(299, 301, start)))) >= {
        299,
        300,
        301,
    }


@pytest.mark.parametrize(
    "storage",
    [
        {"name": "At"},
        {"stored_as": pa.string()},
        {"stored_as": pa.timestamp("us", "UTC")},
        {"use_deprecated_int96_timestamps": True},
    ],
)
def test_unsupported_column_storage_falls_back_to_full_scan(
    spark, tmp_path, new_table, storage
):
    path = write_ticks(tmp_path / "t.parquet", **storage)
    window = make_minute_window(299, 400)
    assert len(ids(scan_parquet(spark, path, window))) == 1000
    assert (
        len(
            ids(
                import_parquet(new_table("adopted"), path, TICKS_SPEC.keys).read(window)
            )
        )
        == 1000
    )


def test_timestamp_partition_column_falls_back_to_full_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    df = session.range(1).withColumn("at", expr(f"TIMESTAMP_NTZ '{START}'"))
    df.write.partitionBy("at").parquet(str(tmp_path / "t"))
    assert ids(
        scan_parquet(session, str(tmp_path / "t"), make_minute_window(0, 0))
    ) == [0]


def test_sync_skips_row_groups_before_watermark(tmp_path, new_table):
    path = tmp_path / "ticks.parquet"
    pair = TablePair(
        TICKS_SPEC, write_ticks(path), new_table("replica").create_empty(TICKS_SPEC.ddl)
    )
    control = init_control(new_table("control"))
    assert (
        sync_once(pair, control, until=START + timedelta(minutes=500)).rows_inserted
        == 500
    )

    # Corrupt the first row group so that any sync that reads it fails.
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 200 + content[204:])
    assert sync_once(pair, control, raise_on_error=True).rows_inserted == 499
    assert not sync_once(pair, init_control(control.table, replace=True)).succeeded


def write_partially_corrupt_export(export_dir, intact_row_groups: range) -> str:
    """Write 1,000 runs one minute apart in ten row groups, synced through minute 500.

    Non-key columns outside `intact_row_groups` are deliberately corrupted so reading them fails.
    """
    rows = [
        run(n + 1, last_update_date=START + timedelta(minutes=n)) for n in range(1000)
    ]
    control_row = attempt(1, "SUCCESS", watermark_to=rows[500]["last_update_date"])
    write_parquet([control_row], export_dir / "sync_control.parquet", SYNC_CONTROL)
    write_parquet(rows[:501], export_dir / "run_log_replica.parquet")
    path = export_dir / "run_log.parquet"
    pq.write_table(
        create_arrow_table(rows, RUN_LOG),
        path,
        row_group_size=100,
        use_dictionary=False,
    )
    content = bytearray(path.read_bytes())
    footer = pq.read_metadata(path)
    for group in set(range(10)) - set(intact_row_groups):
        for column in range(1, footer.num_columns):
            start = footer.row_group(group).column(column).data_page_offset
            content[start : start + 16] = b"\xff" * 16
    path.write_bytes(content)
    return str(export_dir)


def test_incremental_scans_skip_data_before_watermark(spark, tmp_path):
    export_dir = write_partially_corrupt_export(tmp_path, range(5, 10))
    assert monitoring.pending_backlog(spark, export_dir).first() == (499,)
    for plan in (previews.merge_upsert, syncing.sync_with_deletes):
        assert len(plan(spark, export_dir).collect()) == 1000
    dataset = Dataset(spark, export_dir)
    assert (
        sync_once(dataset.pair(add_columns=True), dataset.control()).rows_inserted
        == 499
    )


def test_batch_does_not_read_remaining_backlog(spark, tmp_path):
    dataset = Dataset(spark, write_partially_corrupt_export(tmp_path, range(5, 7)))
    pair, control = dataset.pair(), dataset.control()
    assert (
        sync_once(pair, control, until=START + timedelta(minutes=650)).rows_inserted
        == 150
    )
    assert not sync_once(pair, control).succeeded
