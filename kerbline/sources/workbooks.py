"""Read workbooks written by `sinks.workbooks`, parsing them row by row on the executors."""

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from kerbline.sinks.workbooks import CONTINUATION_SUFFIX, SHEET_PATH

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_ROWS_PER_BATCH = 1000


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read each row of the workbooks under `folder` as path, line (zero-based), header and cells.

    Cells are read as strings, with continuation cells merged back in. Empty cells are null.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    schema = "path string, line long, header array<string>, cells array<string>"
    return files_df.select("path", "content").mapInArrow(_read_files, schema)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    string_list_type = pa.list_(pa.string())
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        rows, line_no = _iter_sheet_rows(content.as_py()), 0
        header = next(rows)
        while records := [
            _merge_continued_cells(header, row) for row in islice(rows, _ROWS_PER_BATCH)
        ]:
            yield pa.record_batch(
                {
                    "path": pa.repeat(path, len(records)),
                    "line": pa.array(
                        range(line_no, line_no + len(records)), pa.int64()
                    ),
                    "header": pa.repeat(
                        pa.scalar(header, string_list_type), len(records)
                    ),
                    "cells": pa.array(records, string_list_type),
                }
            )
            line_no += len(records)


def _iter_sheet_rows(content: bytes) -> Iterator[list[str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        SHEET_PATH
    ) as sheet:
        for _, element in ElementTree.iterparse(sheet):
            if element.tag.endswith("}row"):
                escaped_cells = ("".join(cell.itertext()) for cell in element)
                yield [
                    _UNESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
                    for text in escaped_cells
                ]
                element.clear()


def _merge_continued_cells(header: list[str], row: list[str]) -> list[str | None]:
    cells = row[: len(header)]
    overflow = row[len(header) :]
    for label, text in zip(overflow[::2], overflow[1::2], strict=True):
        cells[header.index(label.removesuffix(CONTINUATION_SUFFIX))] += text
    return [text or None for text in cells]
