from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tablesync.llm.queries import shuffled_shards
from tablesync.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_uncoalesced_session,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, fetch_sql_rows


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.invert(positions)) == list(indices)


def test_permutation_is_uncorrelated_across_indices_and_seeds():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.triu(
                np.corrcoef(
                    [indices, positions_a, np.roll(positions_a, 1), positions_b]
                ),
                1,
            )
        ).max()
        < 0.03
    )


def test_permutation_supports_large_domain_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(10**15)
    indices = np.array([0, 10**15 - 1])
    assert list(permutation.invert(permutation.apply(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.apply(np.array([-1]))


def test_shard_and_slot_are_independent_of_input_order_and_partitioning(
    spark, strained_spark
):
    ids = [7 * n - 500 for n in range(403)]
    positions = FeistelPermutation(len(ids), seed=5).apply(np.arange(len(ids)))
    expected = Counter(zip(ids, positions % 8, positions // 8))
    for session, ordered_ids in ((spark, ids), (strained_spark, ids[::-1])):
        sharded_df = assign_shards(
            documents(session, [(n, "same") for n in ordered_ids]), 8, seed=5
        )
        assert collect_row_counts(sharded_df, "doc_id", "shard", "slot") == expected


def test_null_and_duplicate_rows_get_unique_slots(strained_spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        (1, "other"),
        *[(2, "copy")] * 40,
    ]
    docs_df = with_conflicting_columns(documents(strained_spark, rows))
    sharded_df = assign_shards(docs_df, 4)
    assert sharded_df.columns == [*docs_df.columns, "row_number", "shard"]
    assert sorted(4 * row.slot + row.shard for row in sharded_df.collect()) == list(
        range(len(rows))
    )


def test_skewed_duplicates_are_numbered_across_partitions(spark):
    ids = [*range(500), *[500] * 6000, *range(501, 1000)]
    docs_df = documents(
        create_uncoalesced_session(spark), [(n, "same") for n in reversed(ids)]
    )
    rows = assign_shards(docs_df, 8).withColumn("task", spark_partition_id()).collect()
    positions = FeistelPermutation(len(ids)).apply(np.arange(len(ids)))
    assignments = Counter((row.doc_id, 8 * row.slot + row.shard) for row in rows)
    assert assignments == Counter(zip(ids, positions))
    assert max(Counter(row.task for row in rows).values()) < 4000


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(101).toDF("doc_id"), 2), str(tmp_path / "out")
    )
    for shard, size in enumerate((51, 50)):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_manifest_covers_all_documents(spark, data_root):
    manifest_df = shuffled_shards(spark, str(data_root / "sf0.001"))
    sizes = fetch_sql_rows(
        "SELECT doc_id, strlen(text) + 1 FROM documents", data_root / "sf0.001"
    )
    assert collect_row_counts(manifest_df, "doc_id", "size") == Counter(sizes)
    assert collect_row_counts(manifest_df, "shard", "slot") == Counter(
        (n % 8, n // 8) for n in range(len(sizes))
    )
