"""SparkSession defaults and the setting that controls the library's task size."""

import re

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_TASK = "spark.kerbline.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# These settings don't affect results; any session with adaptive query execution enabled works.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Graph iterations and micro-batches reuse query plans, so they benefit from a larger cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("kerbline")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group or graph is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
