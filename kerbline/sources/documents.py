"""Read saved change-set documents into DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbline.commits import resolve_output_path
from kerbline.functions.json_text import parse_json_object
from kerbline.operations import ID_KEY, NO, OPERATIONS, YES, Operation, validate_id_key
from kerbline.operators.frames import union, with_column_evaluated_once
from kerbline.schemas import struct_type

_CASCADING_OPERATIONS = [operation for operation in OPERATIONS if operation.cascade_key]


def entry_schema(id_key: str) -> str:
    """Return the schema of an entry whose object ID is stored under `id_key`."""
    fields = {
        "typeId": "bigint",
        validate_id_key(id_key): "bigint",
        "versjon": "bigint",
        "lukkedato": "string",
        **{operation.cascade_key: "string" for operation in _CASCADING_OPERATIONS},
    }
    return struct_type(fields)


def _document_schema(id_key: str) -> str:
    entries_type = f"struct<vegobjekter: array<{entry_schema(id_key)}>>"
    return struct_type(
        {**{op.key: entries_type for op in OPERATIONS}, "datakatalogversjon": "string"}
    )


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one (request_id, document) row per `.json` file and per line of each `.jsonl` file.

    The ID is a hash of the file path and document text, formatted as a UUID, so it is stable
    across reads.
    """
    folder, digest = (
        resolve_output_path(spark, folder),
        "md5(concat(_metadata.file_path, value))",
    )
    uuid_expr = f"regexp_replace({digest}, '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.*)', '$1-$2-$3-$4-$5')"
    dfs = (
        spark.read.text(
            folder, whole_text, pathGlobFilter=pattern, recursiveFileLookup=True
        )
        for pattern, whole_text in (("*.json", True), ("*.jsonl", False))
    )
    return union(
        df.selectExpr(f"{uuid_expr} AS request_id", "value AS document") for df in dfs
    )


def parse_documents(documents: DataFrame, id_key: str = ID_KEY) -> DataFrame:
    """Parse `document` into a `content` column, which is null unless it is a valid JSON object.

    `id_key` is the JSON key that holds the object ID in each entry.
    """
    parsed = parse_json_object("document", _document_schema(id_key))
    return with_column_evaluated_once(
        documents, "content", f"CAST({parsed} AS {_document_schema(ID_KEY)})"
    )


def explode_document_entries(
    parsed_df: DataFrame, *columns: str, operations: Iterable[Operation] = OPERATIONS
) -> DataFrame:
    """Return one row per entry of the given operations, keeping `columns` from the document row."""
    operation_structs = ", ".join(
        f"named_struct('operation', '{op.key}', '_entries', content.{op.key}.vegobjekter)"
        for op in operations
    )
    cascade_cases = " ".join(
        f"WHEN '{op.key}' THEN _entry.{op.cascade_key}" for op in _CASCADING_OPERATIONS
    )
    shared_columns = [*columns, "operation", "datakatalogversjon"]
    return (
        parsed_df.selectExpr(
            *columns,
            "content.datakatalogversjon",
            f"inline(array({operation_structs}))",
        )
        .selectExpr(*shared_columns, "posexplode(_entries) AS (pos, _entry)")
        .filter("_entry IS NOT NULL")
        .selectExpr(
            *columns,
            "operation",
            "pos",
            "_entry.typeId AS type_id",
            f"_entry.{ID_KEY} AS object_id",
            "_entry.versjon",
            f"CASE (CASE operation {cascade_cases} END) WHEN '{YES}' THEN true WHEN '{NO}' THEN false END"
            " AS kaskade",
            "_entry.lukkedato",
            "datakatalogversjon",
        )
    )
