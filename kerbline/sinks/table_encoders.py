"""Executor-side encoders that serialise Arrow records to table files with dynamic schemas.

A record is either a struct of lists, which are concatenated to fill the columns, or a list of
(`path`, `value`) pairs, where `path` is the column name and a null path means the first column.
"""

import json
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

from kerbline.sinks.workbooks import write_sheet

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
SEPARATOR = ";"
CHARS_TO_QUOTE = (SEPARATOR, '"', "\n", "\r")

# Batches are sized by cell count, so their size doesn't depend on the table's width.
_CELLS_PER_BATCH = 2**22

Records = Iterator[pa.Array]


def fill_table(
    file_format: str, stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write a table file, taking `header` from the first row and a `record` from each later row."""
    first_batch = next(batches)
    header = first_batch["header"][0].values
    batch_size = max(_CELLS_PER_BATCH // max(len(header), 1), 1)
    arrays = (batch["record"] for batch in chain([first_batch.slice(1)], batches))
    records = (
        array[start : start + batch_size]
        for array in arrays
        for start in range(0, len(array), batch_size)
    )
    _ENCODERS[file_format](stream, header, records)


def _split_column_blocks(records: pa.Array, header: pa.Array) -> list[pa.Array]:
    """Return one row-major array of cells per block of adjacent columns of the same type."""
    if pa.types.is_struct(records.type):
        return [list_array.flatten() for list_array in records.flatten()]
    paths, values = records.flatten().flatten()
    row_indices = np.repeat(
        np.arange(len(records)), pc.list_value_length(records).to_numpy()
    )
    column_indices = pc.index_in(paths, header).fill_null(0).to_numpy()
    value_indices = np.full(len(records) * len(header), -1, np.int32)
    value_indices[row_indices * len(header) + column_indices] = np.arange(len(values))
    return [values.take(pa.array(value_indices, mask=value_indices < 0))]


def _iter_columns(records: pa.Array, header: pa.Array) -> Iterator[pa.Array]:
    for cells in _split_column_blocks(records, header):
        width = len(cells) // len(records)
        yield from (
            cells.take(np.arange(column, len(cells), width)) for column in range(width)
        )


def _iter_rows(header: pa.Array, records: Records) -> Iterator[tuple]:
    for batch in records:
        yield from zip(*(column.to_pylist() for column in _iter_columns(batch, header)))


def _encode_delimited_lines(cells: pa.Array, n_lines: int) -> pa.Buffer:
    """Encode cells as delimited text.

    Empty cells in a single-column table are quoted, so only a row with no cells gives a blank line.
    """
    cells, width, quote_pattern = (
        cells.cast(pa.string()),
        len(cells) // n_lines,
        "|".join(CHARS_TO_QUOTE),
    )
    if width == 1:
        cells = cells.fill_null("")
        quote_pattern = rf"{quote_pattern}|\A\z"
    quoted = pc.binary_join_element_wise(
        '"', pc.replace_substring(cells, '"', '""'), '"', ""
    )
    encoded = pc.if_else(
        pc.match_substring_regex(cells, quote_pattern), quoted, cells
    ).fill_null("")
    rows = pa.ListArray.from_arrays(np.arange(n_lines + 1) * width, encoded)
    lines = pa.concat_arrays([pc.binary_join(rows, SEPARATOR), pa.array([""])])
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
        0
    ].as_buffer()


def _write_text(stream: pa.NativeFile, header: pa.Array, records: Records) -> None:
    stream.write(BYTE_ORDER_MARK.encode())
    stream.write(_encode_delimited_lines(header, 1))
    for batch in records:
        (cells,) = _split_column_blocks(batch, header)
        stream.write(_encode_delimited_lines(cells, len(batch)))


def _write_json(stream: pa.NativeFile, header: pa.Array, records: Records) -> None:
    names = header.to_pylist()
    for row in _iter_rows(header, records):
        non_null = {name: cell for name, cell in zip(names, row) if cell is not None}
        stream.write(
            f"{json.dumps(non_null, ensure_ascii=False, separators=(',', ':'))}\n".encode()
        )


def _write_workbook(stream: pa.NativeFile, header: pa.Array, records: Records) -> None:
    write_sheet(stream, header.to_pylist(), _iter_rows(header, records))


def _write_parquet(stream: pa.NativeFile, header: pa.Array, records: Records) -> None:
    names = header.to_pylist()
    tables = (pa.table(list(_iter_columns(batch, header)), names) for batch in records)
    first_table = next(
        tables, pa.schema((name, pa.string()) for name in names).empty_table()
    )
    with pq.ParquetWriter(stream, first_table.schema) as writer:
        for table in chain([first_table], tables):
            writer.write_table(table)


_ENCODERS = {
    "csv": _write_text,
    "txt": _write_text,
    "json": _write_json,
    "xlsx": _write_workbook,
    "parquet": _write_parquet,
}
