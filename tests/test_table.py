"""Tests for writable tables: plain Parquet reads, atomic writes, conflicts, import, compaction."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, xxhash64

from tablesync import SchemaMismatch, Table, TableSyncError, WriteConflict
from tablesync.jobs.arranging import import_parquet, compact
from tablesync.jobs.editing import (
    append_missing_rows,
    find_files_with_keys,
    replace_keys,
)
from tablesync.sources import scratch as scratch_space
from tablesync.sources.files import Folder
from tablesync.sources.key_ranges import scan_key_ranges
from tablesync.sources.layout import PartitionSpec
from tablesync.sources.scratch import (
    Scratch,
    materialize,
    release_materialized,
    get_checkpoint_dir,
)

LAYOUTS = [None, PartitionSpec("tens", "id DIV 10", "id")]


def ids(df):
    return sorted(row.id for row in df.collect())


def create_single_partition_df(spark, start, end):
    return spark.range(start, end, numPartitions=1)


def test_reading_missing_table_raises(new_table):
    with pytest.raises(TableSyncError, match="no table"):
        new_table("absent").read()


@pytest.mark.parametrize("folders", LAYOUTS)
def test_other_engines_read_exactly_the_current_rows_and_columns(
    spark, new_table, folders
):
    table = new_table("t").create(spark.range(8, 11), folders)
    path = table.plain_path()
    table.overwrite(table.read().select((col("id") + 10).alias("id")))
    assert sorted(spark.read.parquet(path).collect()) == [(18,), (19,), (20,)]
    assert duckdb.sql(f"SELECT sum(id) FROM '{path}/*.parquet'").fetchall() == [(57,)]
    table.state().truncate()
    assert spark.read.parquet(path).select("id").collect() == []


def test_failed_write_commits_nothing(spark, new_table):
    table = new_table("t").create(spark.range(3))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(8).selectExpr("if(id = 7, raise_error('no'), id) AS id")
        )
    assert ids(spark.read.parquet(table.path)) == [0, 1, 2]


@pytest.mark.parametrize("folders", LAYOUTS)
@pytest.mark.parametrize("moves_done", [1, 2, 4])
def test_interrupted_write_is_never_partially_visible(
    spark, new_table, folders, moves_done
):
    table = new_table("t").create(spark.range(9, 11, numPartitions=2), folders)
    move_counter = count()
    path = table.plain_path()
    original_move = Folder.move_once

    def move_or_fail(folder, *names):
        if next(move_counter) == moves_done:
            raise OSError("killed")
        original_move(folder, *names)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_once", move_or_fail)
        table.overwrite(spark.range(19, 21, numPartitions=2))
    with pytest.raises(Exception, match="write-in-progress"):
        spark.read.parquet(path).collect()
    assert ids(table.read()) == ids(spark.read.parquet(path)) == [19, 20]


def test_write_from_stale_snapshot_conflicts_and_leaves_no_staged_files(
    spark, new_table
):
    table = new_table("t").create_empty("id bigint")
    snapshot = table.state()
    snapshot.append(spark.range(1))
    with pytest.raises(WriteConflict):
        snapshot.append(spark.range(5, 6))
    assert ids(table.read()) == [0]
    assert not list(Path(table.path).glob("_writes/staged-*"))


def test_self_contained_write_conflicts_only_on_files_it_rewrites(spark, new_table):
    snapshot = new_table("t").create(create_single_partition_df(spark, 0, 1)).state()
    snapshot.append([{"id": 1}])
    snapshot.rewrite(snapshot.added, [{"id": 2}], self_contained=True)
    with pytest.raises(WriteConflict):
        snapshot.rewrite(snapshot.added, [{"id": 3}], self_contained=True)
    assert ids(snapshot.table.read()) == [1, 2]


def test_write_does_not_list_data_files_or_commit_history(
    spark, new_table, monkeypatch
):
    table = new_table("t").create(spark.range(40, numPartitions=40))
    monkeypatch.delattr(Folder, "last_name")
    monkeypatch.delattr(Folder, "data_files")
    snapshot = table.state().append([{"id": 40}])
    assert len(Path(table.path, "_writes/0000000002/write.json").read_bytes()) < 600
    assert ids(snapshot.read()) == list(range(41))


def test_exactly_one_concurrent_exclusive_create_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name in map(str, range(5)):
        with ThreadPoolExecutor(8) as pool:
            create = partial(folder.create_exclusively, name, "x")
            results = list(pool.map(create, map(bytes, range(8))))
        assert results.count(True) == 1
        assert len(folder.read(f"{name}/x")) == results.index(True)


def test_write_allows_new_columns_but_rejects_type_changes(spark, new_table):
    snapshot = new_table("t").create(spark.range(1)).state()
    with pytest.raises(SchemaMismatch):
        snapshot.append(spark.range(1).selectExpr("string(id) AS id"))
    evolved_snapshot = snapshot.append(spark.range(1, 2).withColumn("note", lit("new")))
    for df in (evolved_snapshot.read(), spark.read.parquet(snapshot.table.path)):
        assert sorted(df.collect()) == [(0, None), (1, "new")]


@pytest.mark.parametrize("partitioned", [False, True])
def test_imported_source_files_are_not_modified(
    spark, new_table, tmp_path, partitioned
):
    source_dir = tmp_path / "old"
    writer = spark.range(4).selectExpr("id AS ID", "int(id % 2) AS half").write
    (writer.partitionBy("half") if partitioned else writer).parquet(str(source_dir))
    original_contents = {
        path: path.read_bytes() for path in source_dir.rglob("*.parquet")
    }

    table = import_parquet(new_table("t"), str(source_dir), ["id"])
    table.overwrite(table.read().where("half = 1"))
    assert ids(table.read()) == [1, 3]
    assert {
        path: path.read_bytes() for path in source_dir.rglob("*.parquet")
    } == original_contents


def test_existing_files_at_new_table_path_must_be_imported(spark, new_table):
    table = new_table("t")
    spark.range(3).write.parquet(table.path)
    with pytest.raises(TableSyncError, match="holds other files"):
        table.create_empty("id bigint")
    assert ids(import_parquet(table, table.path, ["id"]).read()) == [0, 1, 2]


def test_paths_support_spaces_percent_signs_and_glob_characters(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a b%20+ü[1]{x}")).create(
        create_single_partition_df(spark, 0, 2)
    )
    snapshot = table.state()
    assert (
        snapshot.files_of(snapshot.located()) == snapshot.all_files() == snapshot.added
    )


def test_large_table_edits_rewrite_only_files_with_matching_keys(
    strained_spark, tmp_path
):
    df = strained_spark.range(2000, numPartitions=4).withColumn(
        "filler", xxhash64("id")
    )
    table = Table(strained_spark, str(tmp_path)).create(df)
    snapshot = table.state()
    keys_df = strained_spark.range(10, 12)
    assert len(find_files_with_keys(snapshot, keys_df)) == 1

    replace_keys(snapshot, keys_df, strained_spark.range(10, 11))
    assert len(table.state().all_files() & snapshot.added) == 3
    for _ in range(2):
        append_missing_rows(table, df.where("id BETWEEN 9 AND 12"), ["id"])
    assert table.read().count() == 2000
    assert ids(table.read().where("filler IS NULL")) == [10]


@pytest.mark.parametrize(
    "key",
    [
        "(id - 200) * 40000000000000000",
        f"{9 * 10**37} + id",
        "lpad(id, 3, '0')",
        "date_add(DATE '0999-06-01', int(id))",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id * 0.25)",
    ],
)
def test_key_range_scan_finds_all_keys_and_skips_large_gaps(spark, new_table, key):
    df = spark.range(400).selectExpr(f"if(id = 0, NULL, {key}) AS key", "id")
    keys_df = df.where("id IN (0, 20) OR id BETWEEN 300 AND 350")
    scanned_ids = ids(scan_key_ranges(new_table("t").create(df).state(), keys_df))
    is_numeric = df.dtypes[0][1] in ("bigint", "decimal(38,0)")
    assert scanned_ids == (
        [0, 20, *range(300, 351)] if is_numeric else [0, *range(20, 351)]
    )


def test_compaction_preserves_rows(spark, new_table):
    table = new_table("t").create_empty("id bigint")
    for row_id in range(4):
        table.state().append([{"id": row_id}])
    compact(table, ["id"], tolerated=5)
    assert len(table.state().all_files()) == 5
    compact(table, ["id"], tolerated=4)
    assert (len(table.state().all_files()), ids(table.read())) == (1, [0, 1, 2, 3])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(2))
    with Scratch(spark) as scratch:
        assert ids(scratch.keep(spark.range(3))) == [0, 1, 2]
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert not scratch.exists()
    assert ids(unrelated_df) == [0, 1]


def test_release_materialized_deletes_files(spark, monkeypatch):
    monkeypatch.setattr(scratch_space, "_lasting", [])
    files = materialize(spark.range(2)).inputFiles()
    release_materialized()
    assert files and not any(Folder(spark, file).exists() for file in files)
