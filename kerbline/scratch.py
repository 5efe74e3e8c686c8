"""Staging of intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects it from executor loss, and gives the
optimizer accurate size statistics for choosing broadcast joins.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kerbline.filesystem import OwnFolder
from kerbline.functions.sql import Sql, alias_columns
from kerbline.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Rows can be several megabytes. By default Parquet checks the page size only after 100 rows, and
# its codecs retain off-heap buffers as large as the largest page for the executor's lifetime.
_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 32 * 2**20,
}

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def observe_metrics(
    rows: DataFrame, /, **measures: Sql
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the DataFrame's next write."""
    observation = Observation()
    return rows.observe(observation, *map(expr, alias_columns(measures))), observation


@dataclass(frozen=True)
class StagedTable:
    """A materialized intermediate table, with the row count and metrics observed on write."""

    rows: DataFrame
    count: int
    measures: dict
    folder: OwnFolder


def stage(rows: DataFrame, /, *stored_by: str, **measures: Sql) -> StagedTable:
    """Materialize a DataFrame and retain it until the `scratch_scope` or the application ends.

    The output is partitioned by the `stored_by` columns.
    """
    spark = rows.sparkSession
    temp_dir = OwnFolder(spark, get_shared_dir(spark), "kerbline-stage")
    observed_df, observation = observe_metrics(rows, n_rows="count(*)", **measures)
    writer = observed_df.write.options(**_PARQUET_OPTIONS)
    writer.parquet(temp_dir.path, partitionBy=list(stored_by) or None)
    if (scope := _scoped_folders.get()) is None:
        temp_dir.discard_at_exit()
    else:
        scope.append(temp_dir)
    metrics = observation.get
    staged_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
    return StagedTable(staged_df, metrics.pop("n_rows"), metrics, temp_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables staged inside the block on exit. Intended for long-running sessions.

    DataFrames returned by jobs in the block may read those tables, so consume them before exit.
    """
    temp_dirs = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def union_staged_tables(tables: list[StagedTable]) -> DataFrame:
    """Union any number of staged tables with the same schema using a single scan."""
    first_df = tables[0].rows
    paths = [table.folder.path for table in tables]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)
