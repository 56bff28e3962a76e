import gc
import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablesync.operators.skew import MIN_SPLIT_ROWS_SETTING
from tablesync.sources.layout import PARTITION_BYTES_SETTING
from tablesync.sources.table import Table

pytest.register_assert_rewrite("tests.support")

# The tests run thousands of tiny jobs, so favor startup time over peak throughput.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


def pytest_unconfigure():
    """Clear GC callbacks: Hypothesis's keeps modules alive, which DuckDB reports as a leak."""
    gc.callbacks.clear()


@pytest.fixture(scope="session")
def spark():
    """A session in a time zone with DST, to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that simulates large data: skew splitting, tiny partitions, no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_SETTING, "1")
    session.conf.set(PARTITION_BYTES_SETTING, "4000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name))
