"""Reconcile a keyed source with its replica by content rather than by update timestamp.

Where only equality matters, each side shuffles keys and fingerprints instead of full rows, and the
replica is pre-aggregated, so even a heavily duplicated key reaches the join as one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablesync.functions.rows import (
    all_matching_labels,
    all_of,
    fingerprint,
    first_matching_label,
)
from tablesync.operators.merge import KEY_COUNT
from tablesync.operators.ordered import in_order, nearest_non_null
from tablesync.operators.skew import fits_broadcast, lookup
from tablesync.sources.scratch import materialize
from tablesync.spec import TableSpec

_SOURCE = "_source"
_ROW_HASH = "_fingerprint"
_ALL_EQUAL = "_all_equal"


def with_is_replicated(
    source: DataFrame, replica: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add ``is_replicated``: whether any replica row equals the source row in all columns."""
    row_hash = fingerprint(spec.columns).alias(_ROW_HASH)
    replica_hashes_df = (
        replica.select(*spec.keys, row_hash).distinct().withColumn("_found", lit(True))
    )
    return (
        source.select("*", row_hash)
        .join(replica_hashes_df, [*spec.keys, _ROW_HASH], "left")
        .select(*source.columns, isnotnull("_found").alias("is_replicated"))
    )


def _join_replica_summary(
    source: DataFrame, replica: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join source rows to a per-key summary of the replica.

    ``_ALL_EQUAL`` is true if every replica row for the key equals the source row, and null if the
    key is unmatched.
    """
    row_hash = fingerprint(spec.columns).alias(_ROW_HASH)
    hash_bounds = {
        f"_{agg_fn.__name__}_{half}": (agg_fn, col(_ROW_HASH)[half])
        for agg_fn in (F.min, F.max)
        for half in ("high", "low")
    }
    summary_df = (
        replica.select(*spec.keys, spec.stamp, row_hash)
        .groupBy(*spec.keys)
        .agg(
            count("*").alias(KEY_COUNT),
            F.max(spec.stamp).alias("replica_stamp"),
            *(agg_fn(half).alias(name) for name, (agg_fn, half) in hash_bounds.items()),
        )
    )
    all_equal = all_of(col(name) == half for name, (_, half) in hash_bounds.items())
    joined_df = source.select("*", row_hash).join(summary_df, list(spec.keys), how)
    return joined_df.withColumns(
        {_ALL_EQUAL: all_equal, KEY_COUNT: zeroifnull(KEY_COUNT)}
    )


def with_replica_status(
    source: DataFrame, replica: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add replica status columns for each source row's key.

    These are the replica row count (``KEY_COUNT``), the latest ``replica_stamp``, and
    ``is_healthy``: whether there is exactly one replica row and it equals the source row.
    Unused columns add no cost.
    """
    is_healthy = (col(KEY_COUNT) == 1) & col(_ALL_EQUAL)
    return _join_replica_summary(source, replica, spec, "left").select(
        *source.columns, KEY_COUNT, "replica_stamp", is_healthy.alias("is_healthy")
    )


def _join_rows_for_keys(
    source: DataFrame, replica: DataFrame, spec: TableSpec, keys_df: DataFrame
) -> DataFrame:
    """Return the replica rows for ``keys_df``, each with its source row as the struct ``_SOURCE``.

    A mostly in-sync replica differs in few keys, in which case only their rows are shuffled.
    """
    filtered_source = source.join(keys_df, list(spec.keys), "left_semi")
    if fits_broadcast(keys_df):
        replica = replica.join(keys_df, list(spec.keys), "left_semi")
    source_structs_df = filtered_source.select(
        *spec.keys, struct(*spec.value_columns).alias(_SOURCE)
    )
    return lookup(replica, source_structs_df, spec.keys, "inner")


def reconcile_rows(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key on which source and replica differ; all null keys count as one.

    Mismatches are detected by fingerprint. Values are compared only for ``different`` keys.
    """
    finding_conditions = {
        "missing": col(KEY_COUNT) == 0,
        "extra": isnull(_ROW_HASH),
        "different": ~col(_ALL_EQUAL),
        "duplicated": col(KEY_COUNT) > 1,
    }
    findings_df = materialize(
        _join_replica_summary(source, replica, spec, "full")
        .select(
            *spec.keys,
            first_matching_label(finding_conditions).alias("finding"),
            KEY_COUNT,
        )
        .withColumnRenamed(KEY_COUNT, "replica_rows")
        .where("finding IS NOT NULL")
    )
    mismatched_keys_df = findings_df.where(col("finding") == "different").select(
        *spec.keys
    )
    column_differs = {
        c: expr(f"bool_or(NOT `{c}` <=> {_SOURCE}.`{c}`)") for c in spec.value_columns
    }
    column_diffs_df = (
        _join_rows_for_keys(source, replica, spec, mismatched_keys_df)
        .groupBy(*spec.keys)
        .agg(
            array_join(all_matching_labels(column_differs), ",").alias(
                "differing_columns"
            )
        )
    )
    return findings_df.join(column_diffs_df, list(spec.keys), "left")


def reconcile_columns(
    source: DataFrame, replica: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count each kind of mismatch per non-key column, across row pairs with the same key."""

    def count_mismatches(name: str) -> Column:
        source_col = f"{_SOURCE}.`{name}`"
        replica_col = f"`{name}`"
        return struct(
            lit(name).alias("column_name"),
            expr(
                f"count_if({source_col} IS NULL AND {replica_col} IS NOT NULL) AS null_in_source"
            ),
            expr(
                f"count_if({source_col} IS NOT NULL AND {replica_col} IS NULL) AS null_in_replica"
            ),
            expr(f"count_if({source_col} != {replica_col}) AS values_differ"),
        )

    joined_df = _join_replica_summary(source, replica, spec, "inner")
    pair_count = joined_df.agg(zeroifnull(F.sum(KEY_COUNT))).scalar().alias("pairs")
    mismatched_keys_df = materialize(
        joined_df.where(~col(_ALL_EQUAL)).select(*spec.keys)
    )
    return (
        _join_rows_for_keys(source, replica, spec, mismatched_keys_df)
        .agg(array(*map(count_mismatches, spec.value_columns)).alias("lines"))
        .select(inline("lines"))
        .select(
            "column_name",
            pair_count,
            "null_in_source",
            "null_in_replica",
            "values_differ",
        )
    )


def reconcile_digests(
    source: DataFrame, replica: DataFrame, spec: TableSpec, by: Sequence[Column | str]
) -> DataFrame:
    """Compare row counts and content digests per group, aggregating each side independently.

    A digest is derived from the exact sum of the row fingerprints. A sum is order-independent and,
    unlike XOR, does not let duplicate rows cancel out.
    """
    group_cols = source.select(*by).columns

    def compute_digests(df: DataFrame, side: str) -> DataFrame:
        hash_halves = (
            col(_ROW_HASH)[half].cast("decimal(28,0)") for half in ("high", "low")
        )
        digest = sha2(concat_ws(":", count("*"), *map(F.sum, hash_halves)), 256)
        return (
            df.select(*by, fingerprint(spec.columns).alias(_ROW_HASH))
            .groupBy(*group_cols)
            .agg(count("*").alias(f"{side}_rows"), digest.alias(f"{side}_digest"))
        )

    return (
        compute_digests(source, "source")
        .unionByName(compute_digests(replica, "replica"), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("source_rows", "replica_rows")
            ),
            *(F.max(name).alias(name) for name in ("source_digest", "replica_digest")),
        )
        .withColumn("in_sync", col("source_digest").eqNullSafe(col("replica_digest")))
    )


def find_unhealthy_key_ranges(
    source: DataFrame, replica: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the fewest key ranges that cover all source rows needing a resync and no healthy rows.

    Unhealthy rows share a range if and only if their nearest preceding healthy row is the same.
    """
    key = spec.key
    status_df = with_replica_status(source, replica, spec).select(
        key, KEY_COUNT, "is_healthy"
    )
    healthy_key = when(col("is_healthy"), col(key))
    ordered_rows = in_order(status_df, [], [key], like=source).looking_back(
        follows=nearest_non_null(healthy_key)
    )
    return (
        ordered_rows.rows.where("NOT is_healthy")
        .groupBy("follows")
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            count("*").alias("n_rows"),
            count_if(col(KEY_COUNT) == 0).alias("missing_rows"),
        )
        .drop("follows")
    )


def missed_changes(
    source: DataFrame, replica: DataFrame, spec: TableSpec, watermark: Column
) -> DataFrame:
    """Return unreplicated source rows that polling will never pick up, with the ``cause``."""
    updated_at = col(spec.stamp)
    candidates_df = source.where(updated_at.isNull() | (updated_at <= watermark))
    missed_df = with_is_replicated(candidates_df, replica, spec).where(
        "NOT is_replicated"
    )
    cause_conditions = {
        "null_stamp": updated_at.isNull(),
        "not_newer": updated_at <= col("replica_stamp"),
        "tie": updated_at == watermark,
    }
    return with_replica_status(missed_df, replica, spec).select(
        *source.columns,
        (col(KEY_COUNT) > 0).alias("in_replica"),
        "replica_stamp",
        first_matching_label(cause_conditions, otherwise="late").alias("cause"),
    )


def compute_failover_loss(
    source: DataFrame, replica: DataFrame, spec: TableSpec, by: Sequence[str], job: str
) -> DataFrame:
    """Summarise per group the source rows that a restore from the replica would lose or revert."""
    is_unreplicated = ~col("is_replicated")
    unreplicated_timestamp = when(is_unreplicated, col(spec.stamp))
    return (
        with_replica_status(with_is_replicated(source, replica, spec), replica, spec)
        .groupBy(*by)
        .agg(
            count("*").alias("source_rows"),
            count_if(col(KEY_COUNT) == 0).alias("lost_rows"),
            count_if(is_unreplicated & (col(KEY_COUNT) > 0)).alias("outdated_rows"),
            count_distinct(when(is_unreplicated, col(job))).alias("jobs_affected"),
            F.min(unreplicated_timestamp).alias("oldest_unsaved"),
            F.max(unreplicated_timestamp).alias("newest_unsaved"),
        )
    )


def sampled_reconciliation(
    source: DataFrame,
    replica: DataFrame,
    spec: TableSpec,
    by: Sequence[str],
    fraction: float = 0.1,
) -> DataFrame:
    """Estimate per group the fraction of source rows that have no identical replica row.

    Sampling is by key hash, so the sample is the same in every run and on both sides.
    Unsampled rows are neither fingerprinted nor shuffled.
    """
    in_sample = xxhash64(*spec.keys) / 2.0**64 + 0.5 <= fraction
    sample_df = with_is_replicated(
        source.where(in_sample), replica.where(in_sample), spec
    )
    unsampled_df = source.where(~in_sample).select(*by)
    return (
        sample_df.select(*by, "is_replicated")
        .unionByName(unsampled_df, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            count("*").alias("source_rows"),
            count("is_replicated").alias("sampled_rows"),
            avg((~col("is_replicated")).cast("int")).alias("unmatched_share"),
        )
    )


def find_orphans(
    child_df: DataFrame,
    replica: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    watermark: Column,
) -> DataFrame:
    """Return child rows whose parent is missing from the parent replica, with the ``cause``.

    ``child_df`` has one row per parent key; the other arguments describe the parent table.
    """
    parent_df = source.select(
        *spec.keys,
        when(col(spec.stamp) > watermark, "pending").otherwise("missed").alias("cause"),
    )
    return (
        child_df.join(
            replica.select(*spec.keys).distinct(), list(spec.keys), "left_anti"
        )
        .join(parent_df, list(spec.keys), "left")
        .fillna({"cause": "deleted"})
    )
