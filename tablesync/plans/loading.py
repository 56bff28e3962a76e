"""Bootstrap the keyed source table and load insert requests into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablesync.jobs import loading
from tablesync.jobs.control import ControlTable
from tablesync.operators import constraints, requests
from tablesync.plans.dataset import Dataset
from tablesync.plans.syncing import OUTCOME_COLUMNS, row_count
from tablesync.schemas import (
    INSERT_REQUESTS,
    RUN_LOG,
    RUN_LOG_LEGACY,
    RUN_LOG_REPLICA,
    SYNC_CONTROL,
)
from tablesync.sources.scratch import materialize
from tablesync.sources.table import Table


def _prepare_deployment(dataset: Dataset) -> tuple[str, Table, Table, Table]:
    """Return the legacy table's path and handles to the new source, replica and rejects tables."""
    new_tables = map(dataset.new_table, (RUN_LOG.name, RUN_LOG_REPLICA.name, "rejects"))
    return dataset.parquet_path(RUN_LOG_LEGACY.name), *new_tables


def bootstrap_source(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the source bootstrapped from the legacy table, without duplicate or invalid rows."""
    dataset = Dataset(spark, data_dir)
    legacy_path, source, replica, rejects = _prepare_deployment(dataset)
    loading.bootstrap(legacy_path, source, replica, rejects, RUN_LOG, strict)
    return source.read()


def bootstrap_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy rows rejected during bootstrap, with reasons, for manual review."""
    dataset = Dataset(spark, data_dir)
    legacy_path, source, replica, rejects = _prepare_deployment(dataset)
    loading.bootstrap(legacy_path, source, replica, rejects, RUN_LOG)
    return rejects.read()


def install_and_first_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full deployment and return its first control row with source and replica row counts."""
    dataset = Dataset(spark, data_dir)
    legacy_path, source, replica, rejects = _prepare_deployment(dataset)
    control = ControlTable(dataset.new_table(SYNC_CONTROL.name))
    loading.install(legacy_path, source, replica, rejects, control, RUN_LOG)
    return control.read().select(
        "sync_run_id",
        "table_name",
        *OUTCOME_COLUMNS,
        "sync_status",
        row_count(source).alias("source_rows"),
        row_count(replica).alias("replica_rows"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy and replica rows that violate each source constraint."""
    dataset = Dataset(spark, data_dir)
    legacy_violations_df, replica_violations_df = (
        constraints.constraint_violations(dataset.read(spec), spec).select(
            lit(spec.name).alias("table_name"), "*"
        )
        for spec in (RUN_LOG_LEGACY, RUN_LOG_REPLICA)
    )
    return legacy_violations_df.union(replica_violations_df)


def load_run_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending insert requests into a copy of the source and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    source = dataset.writable(RUN_LOG)
    rejects = dataset.new_table("rejected_requests")
    return loading.load_requests(
        dataset.read(INSERT_REQUESTS), source, rejects, RUN_LOG
    )


def rejected_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending insert requests that fail validation, with rejection reasons."""
    dataset = Dataset(spark, data_dir)
    parsed_df = requests.parse_requests(dataset.read(INSERT_REQUESTS), RUN_LOG)
    validation_df = materialize(
        parsed_df.select(*requests.REJECTION_COLUMNS, *RUN_LOG.keys)
    )
    return requests.rejected_requests(validation_df, dataset.read(RUN_LOG), RUN_LOG)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each account's payloads."""
    return requests.profile_payload_schema(
        Dataset(spark, data_dir).read(INSERT_REQUESTS), RUN_LOG
    )
