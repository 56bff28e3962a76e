"""Spark session settings tuned for short, frequently repeated jobs."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Size the codegen cache to fit every job and avoid recompiling on later runs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a session builder with optional performance tuning; any session is supported."""
    return SparkSession.builder.appName("tablesync").config(map=_SETTINGS)
