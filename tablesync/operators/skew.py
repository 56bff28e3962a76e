"""Skew-tolerant joins for data in which one key accounts for a large fraction of the rows.

A *split* is the number of rows that one group may send to one task: a quarter of an average
shuffle partition, but at least ``spark.tablesync.minShareRows``. Larger groups are detected by
sampling and spread across tasks. The sample only affects partitioning, never results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    xxhash64,
)

from tablesync.functions.rows import all_of
from tablesync.sources.layout import estimate_size_in_bytes

MIN_SPLIT_ROWS_SETTING = "spark.tablesync.minShareRows"
SAMPLES_PER_SPLIT = 8

_DEFAULT_MIN_SPLIT_ROWS = "100000"
_SALT = "_salt"
_NUM_SPLITS = "_shares"


def get_min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, _DEFAULT_MIN_SPLIT_ROWS))


def get_max_splits(spark: SparkSession) -> int:
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_for_skew(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SPLIT`` rows per split; return None if all rows fit in one split.

    The sample size depends on the number of shuffle partitions, not on the input size.
    """
    spark, row_count = df.sparkSession, df.count()
    split_rows = max(
        get_min_split_rows(spark), row_count // get_max_splits(spark), SAMPLES_PER_SPLIT
    )
    return (
        df.sample(SAMPLES_PER_SPLIT / split_rows, seed=0)
        if row_count > split_rows
        else None
    )


def materialize_for_broadcast(stats_df: DataFrame) -> DataFrame | None:
    """Collect skew statistics (at most one entry per split) for broadcast; return None if empty.

    Every consumer then sees the same statistics, even if the sample is nondeterministic.
    """
    arrow_table = stats_df.toArrow()
    if not arrow_table.num_rows:
        return None
    return broadcast(
        stats_df.sparkSession.createDataFrame(arrow_table, stats_df.schema)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_aliases[key])) for key in keys
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a lookup table with one or a few rows per key, salting hot keys.

    A hot key's rows are spread over one task per split, and its ``lookup_df`` rows are replicated
    to each. Pass ``like`` to detect hot keys in a cheaper DataFrame with the same keys.
    """
    hot_keys_df = (
        None
        if fits_broadcast(lookup_df)
        else _find_hot_keys(df if like is None else like, keys)
    )
    if hot_keys_df is None:
        return df.join(lookup_df, list(keys), how)

    num_splits = coalesce(col(_NUM_SPLITS), lit(1))
    # Unlike a random salt, the input partition id is stable across task retries.
    salted_df = join_null_safe(df, hot_keys_df, keys, "left").withColumn(
        _SALT, spark_partition_id() % num_splits
    )
    replicated_df = join_null_safe(lookup_df, hot_keys_df, keys, "left").withColumn(
        _SALT, explode(sequence(lit(0), num_splits - 1))
    )
    return (
        salted_df.drop(_NUM_SPLITS)
        .join(replicated_df.drop(_NUM_SPLITS), [*keys, _SALT], how)
        .drop(_SALT)
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, whose cost is dominated by the number of output pairs.

    A key that produces multiple splits of pairs is distributed over a grid of tasks: left rows are
    hashed to grid rows and right rows to grid columns. Both inputs should be materialized.
    """
    spark = left.sparkSession
    key_counts = [
        df.groupBy(key).count().toDF(key, count_col)
        for df, count_col in ((left, "m"), (right, "n"))
    ]
    pair_counts_df = (
        key_counts[0]
        .join(key_counts[1], key)
        .withColumn("pairs", col("m").cast("double") * col("n"))
    )
    pairs_per_split = pair_counts_df.agg(
        F.sum("pairs") / get_max_splits(spark)
    ).scalar()
    num_cells = floor(
        col("pairs") / greatest(pairs_per_split, lit(get_min_split_rows(spark)))
    )
    height = least(ceil(sqrt(num_cells * col("m") / col("n"))), num_cells)
    grid_shape = height.alias("_height"), ceil(num_cells / height).alias("_width")
    grids_df = materialize_for_broadcast(
        pair_counts_df.where(num_cells > 1).select(key, *grid_shape)
    )
    if grids_df is None:
        return left.join(right, key)

    salted_keys = [key, "_height", "_width"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, replication_col: str
    ) -> DataFrame:
        return (
            df.join(grids_df, key, "left")
            .fillna(1, [salt_col, replication_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(
                replication_col, explode(sequence(lit(0), col(replication_col) - 1))
            )
            # An explicit count stops AQE coalescing partitions that are small only before the join.
            .repartition(get_max_splits(spark), *salted_keys)
        )

    joined_df = salt_and_replicate(left, "_height", "_width").join(
        salt_and_replicate(right, "_width", "_height"), salted_keys
    )
    return joined_df.drop("_height", "_width")


def salted_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti join against ``keys_df``, which must be distinct, salting hot keys as in ``lookup``."""
    flagged_df = lookup(df, keys_df.withColumn("_listed", lit(True)), keys_df.columns)
    return flagged_df.where(isnull("_listed")).select(*df.columns)


def deduplicate_hot_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows whose id is a hot key, assuming rows with the same id are identical.

    Other rows are not shuffled, and their duplicates remain.
    """
    hot_keys_df = _find_hot_keys(df, [id_col])
    if hot_keys_df is None:
        return df
    deduplicated_df = join_null_safe(df, hot_keys_df, [id_col], "left_semi").distinct()
    return join_null_safe(df, hot_keys_df, [id_col], "left_anti").union(deduplicated_df)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys estimated to fill at least two splits, with their split counts."""
    sample_df = sample_for_skew(df.select(*keys))
    if sample_df is None:
        return None
    num_splits = (count("*") / SAMPLES_PER_SPLIT).cast("int").alias(_NUM_SPLITS)
    return materialize_for_broadcast(
        sample_df.groupBy(*keys).agg(num_splits).where(col(_NUM_SPLITS) > 1)
    )
