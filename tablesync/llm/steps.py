"""Materialize intermediate results between the steps of a long-running job."""

from pyspark.sql import DataFrame

from tablesync.sources.scratch import Scratch, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finish(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files, and read it back.

    Later steps can then survive executor loss without recomputing this one, and peak disk usage is
    that of the largest step rather than the sum of all steps. If ``scratch`` is given, the data
    lasts only as long as that scratch directory.
    """
    conf = df.sparkSession.conf
    cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF).lower() != "true"
    if cleanup_was_disabled:
        conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return scratch.keep(df) if scratch else materialize(df)
    finally:
        if cleanup_was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, False)
