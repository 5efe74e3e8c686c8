"""Read change set entries from a folder with one JSON file per change set.

A large change set is read in parallel and never fully loaded into memory, regardless of its
formatting (see `json_lists`).
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.json_text import parse_json, parse_json_object
from kerbline.operations import ID_KEY, LIFECYCLE_OPERATIONS, OPERATIONS
from kerbline.operators.frames import with_column_evaluated_once
from kerbline.schemas import struct_type
from kerbline.sources.documents import entry_schema
from kerbline.sources.json_lists import split_json_files

_ENVELOPE_SCHEMA = struct_type(
    {op.key: "struct<vegobjekter: array<string>>" for op in OPERATIONS}
)
# Entries are nested three levels deep: document, operation, list.
_ENTRY_DEPTH = 3


def read_set_files(
    spark: SparkSession, folder: str, id_key: str = ID_KEY
) -> tuple[DataFrame, DataFrame]:
    """Return the entries in the folder's `.json` files, and the file_name of each invalid file.

    A valid file is a well-formed document with exactly one operation. It yields one row per entry:
    file_name, operation_key, pos, entry_keys, kaskade, type_id, object_id and versjon. A file with
    no entries yields one row in which pos and all later columns are null.
    """
    split_files = split_json_files(spark, folder, _ENTRY_DEPTH)
    operation_structs = ", ".join(
        f"named_struct('operation_key', '{op.key}', 'items', content.{op.key}.vegobjekter)"
        for op in OPERATIONS
    )
    valid_df = (
        with_column_evaluated_once(
            split_files.frames, "content", parse_json("frame", _ENVELOPE_SCHEMA)
        )
        .selectExpr(
            "*",
            f"filter(array({operation_structs}), _list -> _list.items IS NOT NULL) AS lists",
        )
        .filter("size(lists) = 1")
        .selectExpr("file_name", "inline(lists)")
    )
    fields_expr = parse_json_object("element", entry_schema(id_key))
    entries_df = with_column_evaluated_once(
        split_files.elements(valid_df), "fields", fields_expr
    ).selectExpr(
        "file_name",
        "operation_key",
        "pos",
        "json_object_keys(element) AS entry_keys",
        f"coalesce({', '.join(f'fields.{op.cascade_key}' for op in LIFECYCLE_OPERATIONS)}) AS kaskade",
        "fields.typeId AS type_id",
        f"fields.`{id_key}` AS object_id",
        "fields.versjon",
    )
    return entries_df, split_files.file_names.join(valid_df, "file_name", "left_anti")
