"""Deterministic shuffling of rows into shards with equal row counts.

Rows are numbered in key order, then a seeded Feistel network permutes the row numbers. Shuffled
position ``p`` maps to slot ``p // n_shards`` of shard ``p % n_shards``. Given the seed and the row
count, the mapping between row numbers and slots can be computed in either direction without
reading any data.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from tablesync.llm.arrays import GOLDEN_RATIO_64, mix64
from tablesync.llm.batches import batch_udf
from tablesync.llm.steps import finish
from tablesync.operators.ordered import in_order, total
from tablesync.operators.skew import SAMPLES_PER_SPLIT, sample_for_skew

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1``.

    The network permutes all integers of an even bit width. Out-of-range results are permuted again
    until they are below ``size`` (cycle walking), which averages fewer than four iterations.
    """

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys()))

    def invert(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64)
        return mix64(
            mix64(seeds)
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        # Swap the halves back so that reversing the round keys inverts the network.
        return right << half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``row_number``, ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, not on input ordering or partitioning. Null keys sort first, and ties on
    the key are broken by a content hash. Each duplicate row gets its own slot, and heavily
    duplicated rows are spread across tasks. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    permutation = FeistelPermutation(df.count(), seed)

    def shuffled_position(row_numbers: pa.Array) -> np.ndarray:
        return permutation.apply(row_numbers.to_numpy())

    position = batch_udf(df.sparkSession, shuffled_position, "bigint")("row_number")
    sharded_row = (
        col("row")
        .withField("row_number", col("row_number"))
        .withField("shard", (position % n_shards).cast("int"))
        .withField("slot", call_function("div", position, lit(n_shards)))
    )
    return _with_row_numbers(df, key).select(sharded_row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet to new ``shard=<n>`` partition directories.

    Large shards are written by multiple tasks. Reading a shard's files by name gives slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_row_numbers(df: DataFrame, key: str) -> DataFrame:
    """Return each ``row`` struct with a global ``row_number``, computed in key-range blocks."""
    content_hash = xxhash64(to_json(struct("*"), {"timeZone": "UTC"}))
    keyed_df = df.select(
        struct("*").alias("row"), col(key).alias("key"), content_hash.alias("tie")
    )
    sort_cols = ["key", "tie"]
    if _has_skewed_key(keyed_df.select("key")):
        # Splitting identical rows across blocks requires a unique tiebreaker. Their order does not
        # affect the result, but it must be materialized so that task retries see the same ids.
        keyed_df = finish(keyed_df.withColumn("copy", monotonically_increasing_id()))
        sort_cols.append("copy")
    return in_order(keyed_df, [], sort_cols).looking_back(row_number=total(lit(1))).rows


def _has_skewed_key(keys_df: DataFrame) -> bool:
    """Return whether any ``key`` has too many rows for a single task."""
    if (sample_df := sample_for_skew(keys_df)) is None:
        return False
    return (
        sample_df.groupBy("key").count().where(col("count") > SAMPLES_PER_SPLIT).count()
        > 0
    )
