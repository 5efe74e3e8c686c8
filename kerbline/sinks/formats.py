"""Readers and writers for the export file formats.

An export is a directory of part files, each with its own header. `csv` and `txt` are both
semicolon-delimited UTF-8 with a byte-order mark (BOM). In those formats and in `xlsx`, nested
values are serialized as JSON in a single cell, and nulls are written as empty cells.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from kerbline.commits import resolve_output_path
from kerbline.functions.sql import identifier, literals
from kerbline.scratch import scratch_scope, stage
from kerbline.session import rows_per_task
from kerbline.sinks.table_encoders import BYTE_ORDER_MARK, CHARS_TO_QUOTE, SEPARATOR
from kerbline.sinks.table_files import write_table_files
from kerbline.sinks.workbooks import write_workbooks

log = logging.getLogger(__name__)

TEXT_FORMATS = ("csv", "txt")
FORMATS = (*TEXT_FORMATS, "xlsx", "json", "parquet")
_FORMAT_ALIASES = {"excel": "xlsx"}

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_format(requested: str) -> str:
    """Resolve a case-insensitive format name, falling back to CSV with a warning if unknown."""
    name = _FORMAT_ALIASES.get(requested.lower(), requested.lower())
    if name in FORMATS:
        return name
    log.warning(
        "Unknown format %r, writing csv; known formats: %s",
        requested,
        ", ".join(FORMATS),
    )
    return "csv"


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is an array, map or struct, which cells store as JSON."""
    return isinstance(data_type, ArrayType | MapType | StructType)


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings."""
    renamed_df = rows.toDF(*(f"column_{i}" for i in range(len(rows.columns))))
    exprs = (
        f"to_json({f.name})" if is_nested(f.dataType) else f.name
        for f in renamed_df.schema
    )
    return renamed_df.selectExpr(*exprs).toDF(*rows.columns)


def write_export(
    rows: DataFrame, path: str, file_format: str = "csv", single_file: bool = False
) -> None:
    """Write a DataFrame to a new directory in one of `FORMATS`.

    With `single_file`, rows are still computed in parallel but are written by a single task. The
    option has no effect on workbooks.
    """
    if file_format == "xlsx":
        write_workbooks(
            serialize_nested_columns(rows), path, rows_per_task(rows.sparkSession)
        )
        return
    export_df = serialize_nested_columns(rows) if file_format in TEXT_FORMATS else rows
    partitioned_df = export_df.repartition(1) if single_file else export_df
    if file_format in TEXT_FORMATS:
        _write_text(partitioned_df, path, file_format)
    else:
        partitioned_df.write.format(file_format).save(path)


def _write_text(rows: DataFrame, path: str, extension: str) -> None:
    """Write delimited text with a BOM, using a custom writer for headers Spark can't handle.

    Spark's CSV writer would put the BOM inside the quotes of a quoted first header, and it rejects
    column names that differ only by case.
    """
    first_col, *other_cols = columns = rows.columns
    if set(first_col).isdisjoint(CHARS_TO_QUOTE) and len(
        set(map(str.lower, columns))
    ) == len(columns):
        bom_df = rows.toDF(BYTE_ORDER_MARK + first_col, *other_cols)
        bom_df.write.options(**_CSV_OPTIONS, emptyValue="", extension=extension).csv(
            path
        )
        return
    renamed_df = rows.toDF(*(f"column_{i}" for i in range(len(columns))))
    record_expr = f"struct(array({', '.join(f'string({name})' for name in renamed_df.columns)})) AS record"
    file_name_expr = (
        f"format_string('part-%05d.{extension}', spark_partition_id()) AS file_name"
    )
    keyed_df = renamed_df.selectExpr(
        file_name_expr, "monotonically_increasing_id() AS row_key", record_expr
    )
    with scratch_scope():
        records_df = stage(keyed_df).rows
        default_file_df = rows.sparkSession.range(1, numPartitions=1).selectExpr(
            file_name_expr
        )
        files_df = records_df.select("file_name").union(default_file_df).distinct()
        headers_df = files_df.selectExpr("*", f"array({literals(columns)}) AS header")
        write_table_files(headers_df, records_df, path, extension)


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an export (except `xlsx`) with the given schema. Empty text cells become null."""
    path = resolve_output_path(spark, path)
    if file_format not in TEXT_FORMATS:
        return spark.read.schema(schema).format(file_format).load(path)
    nested_types = {
        field.name: field.dataType for field in schema if is_nested(field.dataType)
    }
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_types else f.dataType)
            for f in schema
        ]
    )
    rows = (
        spark.read.schema(csv_schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)
    )
    return rows.withColumns(
        {
            name: from_json(identifier(name), data_type)
            for name, data_type in nested_types.items()
        }
    )
