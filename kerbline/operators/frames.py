"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.filesystem import reads_few_small_files
from kerbline.functions.sql import Sql, alias_columns

# A Parquet file of up to this size is usually one row group, which only one task can read.
_SMALL_FILE_BYTES = 128 * 2**20


def summarise(rows: DataFrame, keys: Sequence[str], /, **aggregates: Sql) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_columns(aggregates)))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(rows: DataFrame, keys: Sequence[Sql], order: Sql) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in the given order.

    Spark plans this as a group limit on both sides of the shuffle. Each input partition emits
    one row per key, so a skewed key does not produce an oversized task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return rows.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input read from a few small files, so that expensive parsing uses all cores.

    Larger inputs already have enough partitions and aren't shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if not rows.isStreaming and reads_few_small_files(
        rows, cores // 4, _SMALL_FILE_BYTES
    ):
        return rows.repartition(cores)
    return rows


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Sql) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    The optimizer inlines an ordinary column's expression into every downstream filter on it, which
    would parse the same text repeatedly. Wrapping the expression in a generator prevents this.
    """
    return rows.selectExpr("*", f"explode_outer(array({expr})) AS {name}")
