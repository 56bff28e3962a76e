"""Partitioning and clustering that limit the number of files later reads and merges touch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id, xxhash64
from pyspark.sql.types import DecimalType, IntegralType

PARTITION_BYTES_SETTING = "spark.tablesync.folderBytes"

_DEFAULT_PARTITION_BYTES = str(16 << 30)
# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Keys this many times the key span out of range are outliers, and share a partition at each end.
_GROWTH_HEADROOM = 100
_KEY_SAMPLE_SIZE = 200


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows so that each file holds one sorted key range.

    The input partition ID breaks ties, which lets a skewed key span several files. Unlike a random
    salt, it sends a row to the same file when its task is retried.
    """
    salted_df = df.withColumn("_part", spark_partition_id())
    range_cols = [*keys, "_part"]
    ranged_df = salted_df.repartitionByRange(
        *([num_files, *range_cols] if num_files else range_cols)
    )
    return ranged_df.drop("_part").sortWithinPartitions(*keys)


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by a SQL expression: one ``<name>=<value>`` directory per value, including null.

    If the expression depends only on the column ``key``, a merge reads only affected partitions.
    """

    name: str
    expression: str
    key: str | None = None

    @classmethod
    def daily(cls, time: str, name: str) -> PartitionSpec:
        return cls(name, f"CAST(`{time}` AS DATE)")

    @classmethod
    def by_key(cls, df: DataFrame, key: str) -> PartitionSpec | None:
        """Partition by equal-width key ranges of about ``spark.tablesync.folderBytes`` each.

        Returns None if the data fits in one partition or the key is not integral.
        """
        target_bytes = int(
            df.sparkSession.conf.get(PARTITION_BYTES_SETTING, _DEFAULT_PARTITION_BYTES)
        )
        num_partitions = math.ceil(estimate_size_in_bytes(df) / target_bytes)
        dtype = df.schema[key].dataType
        is_integral = isinstance(dtype, IntegralType | DecimalType) and not getattr(
            dtype, "scale", 0
        )
        if num_partitions < 2 or not is_integral:
            return None
        # Use the interquartile range of distinct keys, which is robust to placeholders and outliers.
        sample_df = (
            df.select(key)
            .dropna()
            .distinct()
            .orderBy(xxhash64(key))
            .limit(_KEY_SAMPLE_SIZE)
        )
        values = sorted(int(value) for (value,) in sample_df.collect())
        if len(values) < 2:
            return None
        q1 = values[len(values) // 4]
        q3 = values[3 * len(values) // 4]
        width = min(-(2 * (q1 - q3) // num_partitions), 10**37)
        headroom = _GROWTH_HEADROOM * 2 * (q3 - q1)
        bounds = max(q1 - headroom, 1 - 10**38), min(q3 + headroom, 10**38 - 1)
        clamped_key = f"least(greatest(`{key}`, {bounds[0]}), {bounds[1]})"
        return cls("key_bucket", f"{clamped_key} - {clamped_key} % {width}", key)

    def value(self) -> Column:
        return expr(self.expression).alias(self.name)

    def named(self, value: str | None) -> str:
        return f"{self.name}={_NULL_PARTITION_VALUE if value is None else value}"

    def holding(self, df: DataFrame) -> set[str]:
        """Return the names of the partition directories that the rows of ``df`` belong in."""
        values = df.select(self.value().cast("string")).distinct().collect()
        return {self.named(value) for (value,) in values}

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer for ``df``.

        Key partitioning expects input already clustered by key. Otherwise the input is rebalanced.
        """
        df = df.select("*", self.value())
        if self.key:
            return df.sortWithinPartitions(self.name, self.key).write.partitionBy(
                self.name
            )
        return df.hint("rebalance", self.name).write.partitionBy(self.name)
