"""Run lineage and job dependencies."""

from pyspark.sql import DataFrame, SparkSession

from tablesync.operators import lineage
from tablesync.plans.dataset import Dataset
from tablesync.schemas import RUN_LOG, RUN_LOG_REPLICA


def run_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to its root run, flagging dangling parent references and cycles."""
    return lineage.find_lineage_roots(Dataset(spark, data_dir).read(RUN_LOG))


def run_tree_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run tree's replication status, flagging those a restore would partly recover."""
    dataset = Dataset(spark, data_dir)
    return lineage.run_tree_sync_status(
        dataset.read(RUN_LOG), dataset.read(RUN_LOG_REPLICA)
    )


def job_dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all jobs downstream of each job, which must be rerun if its runs are lost."""
    return lineage.compute_job_dependency_closure(
        Dataset(spark, data_dir).read(RUN_LOG)
    )
