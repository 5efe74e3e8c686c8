"""Write many tables with different schemas in a single Spark job.

Spark's built-in writers support one schema per job and plan each column separately. Here the schema
is passed as data: each file's header is sent to its task as a row, ahead of the records (see
`table_encoders` for their format). The query plan is therefore independent of the number and width
of the tables, and any string can be a column name.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from kerbline.commits import StagedOutput, is_committed
from kerbline.functions.sql import literals
from kerbline.operators.frames import summarise, union
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage
from kerbline.session import rows_per_task
from kerbline.sinks.table_encoders import fill_table
from kerbline.sinks.task_files import write_named_files
from kerbline.sinks.workbooks import MAX_ROWS


@dataclass(frozen=True)
class TableSet:
    """Tables stored as `headers` (`folder`, `header`) and `records` (`folder`, `row_key`, `record`).

    Each table is identified by its relative folder, which is empty or ends with a slash. Row keys
    are non-null and unique within a table. If `numbered` is true, they are sequential from 1 and
    the output files preserve that order.
    """

    headers: DataFrame
    records: DataFrame
    numbered: bool = False


def write_table_files(
    headers: DataFrame, records: DataFrame, path: str, file_format: str
) -> dict:
    """Write one file per `file_name` in `headers`, with its records sorted by `row_key`."""
    dfs = [
        headers.select("file_name", "header"),
        records.select("file_name", "row_key", "record"),
    ]
    return write_named_files(
        union(dfs), path, "row_key", partial(fill_table, file_format)
    )


def write_tables(tables: TableSet, path: str, file_format: str) -> dict:
    """Write each table to its folder under the new `path`, as part files of bounded row count."""
    rows_per_file = min(rows_per_task(tables.records.sparkSession), MAX_ROWS // 2)
    part_counts = stage(
        summarise(
            tables.records, ["folder"], n_parts=f"ceil(count(*) / {rows_per_file})"
        )
    )
    file_name = f"format_string('%spart-%07d.{file_format}', folder, part) AS file_name"
    part = (
        f"(row_key - 1) DIV {rows_per_file}"
        if tables.numbered
        else "pmod(xxhash64(row_key), n_parts)"
    )
    records = skew_safe_join(tables.records, part_counts.rows, ["folder"]).selectExpr(
        "*", f"{part} part", file_name
    )
    headers = tables.headers.join(part_counts.rows, "folder", "left").selectExpr(
        "*", "explode(sequence(0L, nvl(n_parts, 1) - 1)) AS part"
    )
    try:
        return write_table_files(
            headers.selectExpr("*", file_name), records, path, file_format
        )
    finally:
        part_counts.folder.discard()


def publish_tables(tables: TableSet, parent_dir: str, file_format: str) -> None:
    """Write the tables missing from `parent_dir`, committing each top-level folder separately."""
    spark = tables.records.sparkSession
    with StagedOutput(spark, parent_dir) as staging:
        committed = [
            name
            for name in staging.names(parent_dir)
            if is_committed(spark, f"{parent_dir}/{name}")
        ]
        is_pending = (
            f"substring_index(folder, '/', 1) NOT IN ({literals(committed)})"
            if committed
            else "true"
        )
        pending = TableSet(
            tables.headers.filter(is_pending),
            tables.records.filter(is_pending),
            tables.numbered,
        )
        write_tables(pending, staging.path, file_format)
        for name in staging.names(staging.path):
            staging.commit(name, name)
