"""Read exported tables without a schema. Each file has its own header and any number of columns."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.commits import resolve_output_path
from kerbline.functions.sql import literal
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import last_non_null_before, scan, total
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import stage
from kerbline.sinks.formats import TEXT_FORMATS
from kerbline.sinks.table_encoders import SEPARATOR
from kerbline.sources.pieces import count_chars, concat_fragments, scan_fragments

_CELL_PATTERN = rf'\G("(?:[^"]++|"")*+"|[^{SEPARATOR}]*+){SEPARATOR}'
_CELLS_PER_BATCH = 2**20


def read_table_files(
    spark: SparkSession,
    folder: str,
    file_format: str = "csv",
    small_files: bool = False,
) -> DataFrame:
    """Read all rows of the text or Parquet files as `file_path`, `row_no` and string `cells`.

    Row 0 of each file is its header. In text files, missing values are read as empty strings.

    Set `small_files` if each text file fits in one task. This skips staging, which suits results
    that are only scanned once.
    """
    if file_format not in (*TEXT_FORMATS, "parquet"):
        raise ValueError(f"Can't read {file_format!r} files without a schema")
    reader = spark.read.options(
        pathGlobFilter=f"*.{file_format}", recursiveFileLookup=True
    )
    if file_format == "parquet":
        return stage(
            _read_parquet_rows(
                reader.load(resolve_output_path(spark, folder), "binaryFile")
            )
        ).rows
    rows_df = _parse_text_rows(
        reader.text(resolve_output_path(spark, folder), lineSep="\n"), small_files
    )
    return rows_df if small_files else stage(rows_df).rows


def _parse_text_rows(lines_df: DataFrame, small_files: bool) -> DataFrame:
    """Group lines into rows and split each row into cells.

    A line starts a new row if an even number of quotes precede it, so files can be split at any line.
    """
    numbered_df = scan_fragments(
        lines_df,
        {"quotes": count_chars('"', "value")},
        small_files,
        quotes_so_far=total("quotes"),
        number=total("int((quotes_so_far - quotes) % 2 = 0)"),
    )
    rows_df = summarise(
        numbered_df, ["file_path", "number"], text=concat_fragments("value", "\n")
    )
    raw_cells = f"regexp_extract_all(text || '{SEPARATOR}', {literal(_CELL_PATTERN)})"
    unquoted_cell = (
        """IF(startswith(c, '"'), replace(substr(c, 2, length(c) - 2), '""', '"'), c)"""
    )
    cells_expr = (
        f"IF(text = '', array(), transform({raw_cells}, c -> {unquoted_cell})) AS cells"
    )
    return rows_df.selectExpr("file_path", "number - 1 AS row_no", cells_expr)


def _read_parquet_rows(files_df: DataFrame) -> DataFrame:
    def to_record_batch(
        path: str, first_row_no: int, columns: list[pa.Array]
    ) -> pa.RecordBatch:
        n_columns, n_rows = len(columns), len(columns[0])
        row_major_indices = (
            np.arange(n_columns * n_rows).reshape(n_columns, n_rows).T.ravel()
        )
        cells = pa.concat_arrays([column.cast(pa.string()) for column in columns]).take(
            row_major_indices
        )
        cell_lists = pa.ListArray.from_arrays(np.arange(n_rows + 1) * n_columns, cells)
        row_numbers = np.arange(first_row_no, first_row_no + n_rows)
        return pa.record_batch(
            {"file_path": [path] * n_rows, "row_no": row_numbers, "cells": cell_lists}
        )

    def read_partition(batches):
        for path, content in (row for batch in batches for row in zip(*batch.columns)):
            parquet_file, row_no = pq.ParquetFile(content.as_buffer()), 1
            header = [pa.array([name]) for name in parquet_file.schema_arrow.names]
            yield to_record_batch(path.as_py(), 0, header)
            for rows in parquet_file.iter_batches(
                max(_CELLS_PER_BATCH // len(header), 1)
            ):
                yield to_record_batch(path.as_py(), row_no, rows.columns)
                row_no += len(rows)

    schema = "file_path string, row_no long, cells array<string>"
    return files_df.select("path", "content").mapInArrow(read_partition, schema)


def with_headers(
    rows_df: DataFrame, file_column: str = "file_path", small_files: bool = False
) -> DataFrame:
    """Return the data rows from `read_table_files`, each with its file's `header`.

    Set `small_files` if each file fits in one task, to forward-fill the headers in a single pass
    instead of joining them.
    """
    if small_files:
        header = last_non_null_before("IF(row_no = 0, cells, NULL)")
        return scan(
            rows_df, [file_column], ["row_no"], split=False, header=header
        ).filter("row_no > 0")
    headers_df = rows_df.filter("row_no = 0").selectExpr(file_column, "cells AS header")
    return skew_safe_join(rows_df.filter("row_no > 0"), headers_df, [file_column])


def explode_non_empty_cells(rows_df: DataFrame) -> DataFrame:
    """Unpivot `read_table_files` rows into `row_key`, `path` and `value` for each non-empty cell.

    Cells of the same record share a key, even if they come from different column shards.
    """
    is_sharded = f"file_path RLIKE {literal(r'/shard=\d+/[^/]*\z')}"
    cells_df = rows_df.selectExpr(
        "file_path",
        "row_no",
        f"IF({is_sharded}, cells[0], concat(file_path, ':', row_no)) AS row_key",
        "posexplode(cells) AS (column_no, value)",
    ).filter(f"column_no > 0 OR NOT {is_sharded}")
    headers_df = cells_df.filter("row_no = 0").selectExpr(
        "file_path", "column_no", "value AS path"
    )
    joined_df = skew_safe_join(
        cells_df.filter("row_no > 0 AND value != ''"),
        headers_df,
        ["file_path", "column_no"],
    )
    return joined_df.select("row_key", "path", "value")
