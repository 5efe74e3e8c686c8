"""Running aggregates over groups of any size.

A window function processes a whole group in one task, so `scan` uses a plain window only when no
group is large. Otherwise it range-partitions the ordered rows into slices, runs the window within
each slice, and merges in the carry-over from the group's preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kerbline.functions.sql import Sql, all_of, identifier
from kerbline.operators.frames import summarise
from kerbline.operators.skew import has_large_group
from kerbline.scratch import StagedTable, stage
from kerbline.session import rows_per_task, shuffle_partitions


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates for a running aggregate's window, slice subtotal and carry-over merge."""

    value: Sql
    over_rows: str
    over_slice: str
    with_carry: str
    includes_current_row: bool


def total(value: Sql = "1") -> RunningAggregate:
    """Return the running sum including the current row; by default, the 1-based row number."""
    return RunningAggregate(
        value, "sum({0})", "sum({0})", "{0} + coalesce({1}, 0)", True
    )


def max_before(value: Sql) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(value, "max({0})", "max({0})", "greatest({0}, {1})", False)


def bit_or_before(value: Sql) -> RunningAggregate:
    """Return the bitwise OR over the preceding rows."""
    return RunningAggregate(
        value, "bit_or({0})", "bit_or({0})", "coalesce({0} | {1}, {0}, {1})", False
    )


def last_non_null_before(value: Sql) -> RunningAggregate:
    """Return the last non-null value in the preceding rows. Wrap it in a struct to keep nulls."""
    last_in_slice = "max_by({0}, IF({0} IS NULL, NULL, {order}))"
    return RunningAggregate(
        value, "last({0}, true)", last_in_slice, "coalesce({0}, {1})", False
    )


def split_hint(table: StagedTable) -> bool | None:
    """Return the `split` argument for `scan`, skipping the group count if the table is small."""
    return False if table.count <= rows_per_task(table.rows.sparkSession) else None


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Sql],
    /,
    split: bool | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate `columns`, grouped by `keys` and in ascending `order`, nulls first.

    The order should be unique within a group. A column may reference those defined before it. Pass
    `split` if it is known whether a group may be large; otherwise group sizes are counted first.
    """
    if split is None:
        split = has_large_group(rows, keys)
    if not split:
        for name, aggregate in columns.items():
            rows = rows.selectExpr(
                "*", f"{_window_expr(aggregate, keys, order)} AS {name}"
            )
        return rows

    n_slices = 2 * shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(n_slices, *keys, *map(expr, order))
    # Range bounds are sampled, so slice IDs are stable only after they are materialized.
    rows = stage(partitioned.selectExpr("*", "spark_partition_id() AS _slice")).rows
    for name, aggregate in columns.items():
        rows = _add_running_column_across_slices(rows, keys, order, name, aggregate)
    return rows.drop("_slice")


def _over_clause(
    keys: Sequence[str], order: Sequence[Sql], includes_current_row: bool
) -> Sql:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame_end = "CURRENT ROW" if includes_current_row else "1 PRECEDING"
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"OVER ({partition} ORDER BY {', '.join(order)} {frame})"


def _window_expr(
    aggregate: RunningAggregate, keys: Sequence[str], order: Sequence[Sql]
) -> Sql:
    window = _over_clause(keys, order, aggregate.includes_current_row)
    return f"{aggregate.over_rows.format(aggregate.value)} {window}"


def _add_running_column_across_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Sql],
    name: str,
    aggregate: RunningAggregate,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    subtotal = aggregate.over_slice.format(
        aggregate.value, order=f"struct({', '.join(order)})"
    )
    carry_expr = f"{aggregate.over_rows.format('_subtotal')} {_over_clause(keys, ['_slice'], False)}"
    # Only a slice's first group can start in an earlier slice, so at most one row per slice is
    # broadcast.
    carries = (
        summarise(rows, slice_keys, _subtotal=subtotal)
        .selectExpr(
            f"struct({', '.join(slice_keys)}) AS _into", f"{carry_expr} AS _carry"
        )
        .filter("_carry IS NOT NULL")
    )
    join_condition = expr(all_of(f"{key} <=> _into.{key}" for key in slice_keys))
    merged_expr = f"{aggregate.with_carry.format('_local', '_carry')} AS {name}"
    return (
        rows.selectExpr("*", f"{_window_expr(aggregate, slice_keys, order)} AS _local")
        .join(broadcast(carries), join_condition, "left")
        .selectExpr(*map(identifier, rows.columns), merged_expr)
    )
