"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from kerbline.functions.sql import Sql
from kerbline.llm.arrays import iter_groups
from kerbline.operators.frames import (
    repartition_small_input,
    summarise,
    union,
    with_column_evaluated_once,
)
from kerbline.scratch import StagedTable, stage
from kerbline.session import rows_per_task, shuffle_partitions

# The `text` column, made safe to decode: null becomes empty, and invalid UTF-8 becomes U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"
# A 128-bit hash of the text, used as the join key because ids may be null or duplicated.
TEXT_KEY = "unhex(left(sha2(coalesce(text, ''), 256), 32))"

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows can be megabytes in size, and each batch is copied several times off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}
# Maximum Bloom filter size in 64-bit words, and the keys per word above which the filter saturates.
_FILTER_WORDS, _KEYS_PER_WORD = 2**19, 48
_UNITS_PER_TASK = 16

GroupFunc = Callable[[pa.Table], Iterable[pa.RecordBatch]]


def select_document_texts(docs: DataFrame, *more: Sql) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `more`, repartitioning small inputs for expensive work."""
    projected = repartition_small_input(docs.select("doc_id", "text"))
    return projected.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text", *more)


def expensive_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimizer won't evaluate twice or push below a shuffle."""
    return arrow_udf(func, return_type).asNondeterministic()


def materialize(rows: DataFrame, /, *stored_by: str, **measures: Sql) -> StagedTable:
    """`stage` the rows and immediately clean up the upstream shuffle files.

    A pipeline's peak disk usage is then that of its largest step, not the sum of all steps.
    Arrow batches sent to Python workers are limited to a few megabytes.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    for name, value in _MATERIALIZE_CONF.items():
        conf.set(name, value)
    try:
        return stage(rows, *stored_by, **measures)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def broadcast_if_small(table: StagedTable) -> DataFrame:
    """Return the table's rows with a broadcast hint if they are within the per-task row limit.

    Meant for narrow tables of a few numeric or key columns. Larger tables are left to a shuffle join.
    """
    can_broadcast = table.count <= rows_per_task(table.rows.sparkSession)
    return broadcast(table.rows) if can_broadcast else table.rows


def bloom_semi_join(rows: DataFrame, build_side: StagedTable, key: str) -> DataFrame:
    """Keep the rows whose `key` occurs in `build_side`, plus false positives, to shrink a join's shuffle.

    The keys are broadcast as a Bloom filter of bounded size. If there are too many, all rows pass.
    """
    return (
        _bloom_join(rows, build_side, key, "inner")
        if _fits_bloom_filter(build_side)
        else rows
    )


def bloom_anti_join(rows: DataFrame, build_side: StagedTable, key: str) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out, which can bypass the shuffle."""
    return (
        _bloom_join(rows, build_side, key, "left_anti")
        if _fits_bloom_filter(build_side)
        else rows.limit(0)
    )


def _fits_bloom_filter(keys: StagedTable) -> bool:
    return keys.count <= _FILTER_WORDS * _KEYS_PER_WORD


def _bloom_join(
    rows: DataFrame, build_side: StagedTable, key: str, how: str
) -> DataFrame:
    word_index = (
        f"pmod(shiftright(_hash, 18), {min(build_side.count // 4 + 1, _FILTER_WORDS)})"
    )
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hashed_keys = build_side.rows.selectExpr(
        f"xxhash64({key}) AS _hash", f"{word_index} AS _marked"
    )
    filter_words = summarise(hashed_keys, ["_marked"], _bits=f"bit_or({bit_mask})")
    probes = with_column_evaluated_once(rows, "_hash", f"xxhash64({key})").selectExpr(
        "*", f"{word_index} AS _word"
    )
    might_contain = expr(f"_word = _marked AND (_bits | {bit_mask}) = _bits")
    return probes.join(broadcast(filter_words), might_contain, how).select(
        *rows.columns
    )


def discard(*tables: StagedTable) -> None:
    """Delete staged tables that no later step reads."""
    for table in tables:
        table.folder.discard()


def apply_per_group(
    partitioned: DataFrame, keys: Sequence[str], func: GroupFunc, schema: str
) -> DataFrame:
    """Apply `func` to each group of rows. The input must already be partitioned by the integer `keys`."""

    def process_partition(batches):
        for group in iter_groups(batches, *keys):
            yield from func(group)

    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def task_count(rows: DataFrame, n_units: int) -> int:
    """Return a task count for `n_units` work units of a few megabytes: several per task, but no idle cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(ceil(n_units / _UNITS_PER_TASK), min(n_units, cores), 1)


def apply_per_target(
    packets: DataFrame, n_tasks: int, func: GroupFunc, schema: str
) -> DataFrame:
    """Partition packets by `target` modulo `n_tasks`, and apply `func` to each target's packets."""
    partitioned = packets.repartitionById(
        n_tasks, (packets["target"] % n_tasks).cast("int")
    )
    return apply_per_group(partitioned, ["target"], func, schema)


def assign_tiles(left: DataFrame, right: DataFrame, salt_by: str) -> DataFrame:
    """Union both sides, adding `is_left` and `tile` so a key's comparisons can be split across tasks.

    Each row's `n_left` and `n_right` give the number of salt buckets for the two sides of its key.
    Rows are replicated so that every pair of left and right buckets gets its own tile.
    """
    combined = union(
        [
            left.selectExpr("*", "true AS is_left"),
            right.selectExpr("*", "false is_left"),
        ]
    )
    salted = combined.selectExpr(
        "*",
        f"pmod(xxhash64({salt_by}), IF(is_left, n_left, n_right)) AS own",
        "explode(sequence(0L, IF(is_left, n_right, n_left) - 1)) AS other",
    )
    tile_expr = "IF(is_left, own * n_right + other, other * n_right + own) AS tile"
    return salted.selectExpr("* EXCEPT (n_left, n_right, own, other)", tile_expr)


def repartition_by_tile(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` and `tile` with a fixed partition count, as even small tiles are expensive."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), key, "tile")
