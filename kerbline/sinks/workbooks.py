"""Export to XLSX workbooks (Office Open XML), each streamed by a single task.

A string that exceeds the cell limit overflows into as many extra cells as needed after the last
column. Each overflow cell is preceded by a label cell containing "<column> (continued)".
"""

import re
import sys
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbline.functions.sql import literals
from kerbline.scratch import stage
from kerbline.sinks.task_files import iter_records, write_named_files

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Worksheet limits: rows excluding the header, characters per cell, and exact integer range.
MAX_ROWS = 1_048_575
MAX_CHARACTERS = 32_767
MAX_NUMBER = 10**15
CONTINUATION_SUFFIX = " (continued)"

# Size of the ID range that `monotonically_increasing_id` assigns to each partition.
_ROW_IDS_PER_TASK = 2**33

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{}}" Target="{{}}"/></Relationships>'
)
SHEET_PATH = "xl/worksheets/sheet1.xml"
# The OOXML package parts required for a single-sheet workbook.
_PACKAGE_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
    f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
    '<Override PartName="/xl/workbook.xml"'
    f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
    f'<Override PartName="/{SHEET_PATH}"'
    f' ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>',
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", "worksheets/sheet1.xml"
    ),
    "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
    '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
}
# Characters that XML can't represent, and underscores that could be misread as an escape sequence.
_ESCAPE_PATTERN = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def _cell_xml(value) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    if isinstance(value, int | float) and abs(value) < MAX_NUMBER:
        return f"<c><v>{value}</v></c>"
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"_x{ord(match[0]):04X}_", escape(str(value))
    )
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escaped}</t></is></c>'


def _split_oversized_cells(header: Sequence[str], record: Sequence) -> list:
    """Return the record with overflow text moved to labelled cells after the last column."""
    cells = list(record)
    for column, text in enumerate(record):
        if isinstance(text, str) and 2 * len(text) > MAX_CHARACTERS:
            # XLSX counts characters outside the Basic Multilingual Plane as two (surrogate pairs).
            chunk_size = (
                MAX_CHARACTERS if ord(max(text)) <= 0xFFFF else MAX_CHARACTERS // 2
            )
            cells[column] = text[:chunk_size]
            for start in range(chunk_size, len(text), chunk_size):
                cells += [
                    header[column] + CONTINUATION_SUFFIX,
                    text[start : start + chunk_size],
                ]
    return cells


def write_sheet(
    stream: pa.NativeFile, header: Sequence[str], records: Iterable[Sequence]
) -> None:
    """Write a single-sheet workbook to `stream`."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as package:
        for part, content in _PACKAGE_PARTS.items():
            package.writestr(part, content)
        with package.open(SHEET_PATH, "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode())
            for record in chain(
                [header], (_split_oversized_cells(header, record) for record in records)
            ):
                sheet.write(f"<row>{''.join(map(_cell_xml, record))}</row>".encode())
            sheet.write(b"</sheetData></worksheet>")


def _spread(record: dict) -> list:
    fields = (
        value if isinstance(value, list) else [value] for value in record.values()
    )
    return list(chain.from_iterable(fields))


def write_named_workbooks(rows: DataFrame, path: str, order: str) -> dict:
    """Write one workbook per `file_name` to a new directory, in one pass even if columns differ.

    The first row of each file supplies its `header`. Each `record` field maps to one cell, except
    lists, which expand to one cell per element. Null records are skipped. The caller must keep each
    file within `MAX_ROWS`.
    """

    def write_workbook(
        stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
    ) -> None:
        first_row = next(file_rows := iter_records(batches))
        records = (row["record"] for row in chain([first_row], file_rows))
        write_sheet(stream, first_row["header"], map(_spread, filter(None, records)))

    return write_named_files(rows, path, order, write_workbook)


def write_workbooks(rows: DataFrame, path: str, rows_per_file: int) -> None:
    """Write flat rows to workbooks in a new directory, preserving order and repeating the header."""
    row_limit = min(rows_per_file, MAX_ROWS)
    header = f"array({literals(rows.columns)})"
    renamed = rows.toDF(*(f"column_{i}" for i in range(len(rows.columns))))
    # Materialise the row IDs so that a retried task writes the same files.
    numbered = stage(
        renamed.selectExpr("struct(*) AS record", "monotonically_increasing_id() AS n")
    )
    header_only = rows.sparkSession.range(1).selectExpr(
        "string(NULL) AS record", "id AS n"
    )
    row_index = f"(n % {_ROW_IDS_PER_TASK})"
    with_file_names = (numbered.rows if numbered.count else header_only).selectExpr(
        f"format_string('part-%05d-%05d.xlsx', n div {_ROW_IDS_PER_TASK}, {row_index} div {row_limit})"
        " AS file_name",
        f"IF({row_index} % {row_limit} = 0, {header}, NULL) AS header",
        "*",
    )
    try:
        write_named_workbooks(with_file_names, path, "n")
    finally:
        numbered.folder.discard()
