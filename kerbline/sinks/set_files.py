"""Write each change set as an indented JSON file, ready for submission."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from kerbline.functions.json_text import to_json_scalar
from kerbline.functions.sql import literal
from kerbline.operations import ID_KEY, OPERATIONS, operation_key
from kerbline.operators.catalogue import DEFAULT_CATALOGUE_VERSION
from kerbline.operators.changesets import entry_json_members
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import scan, split_hint, total
from kerbline.scratch import StagedTable, scratch_scope, stage
from kerbline.sinks.task_files import iter_records, write_named_files

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EMPTY_DOCUMENT = """{
    "%s": {
        "vegobjekter": []
    },
    "datakatalogversjon": %s
}
"""
_LIST_LINE, _ENTRY_LINE, _MEMBER_LINE = ("\n" + "    " * depth for depth in (2, 3, 4))
# Closes one entry's JSON object and opens the next.
_ENTRY_SEPARATOR = f"{_ENTRY_LINE}}},{_ENTRY_LINE}{{"
# Small enough that an Arrow batch of 10,000 chunks fits in a task's memory.
_CHUNK_BYTES = 2**13


def write_set_files(
    sets: DataFrame,
    entries: DataFrame,
    path: str,
    id_key: str = ID_KEY,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
) -> dict:
    """Write `<changeset_id>.json` for each change set, with its entries ordered by entry_id.

    `entries` must include their change set's columns and belong only to `sets`. They are serialised
    in their existing partitions and concatenated into chunks in parallel, so the task that writes
    a file only has to append the chunks.
    """
    member_cases = " ".join(
        f"WHEN '{op.name}' THEN array({', '.join(entry_json_members(op, id_key, ': '))})"
        for op in OPERATIONS
    )
    file_name = "concat(changeset_id, '.json') AS file_name"
    entry_json = f"concat_ws({literal(',' + _MEMBER_LINE)}, CASE operation {member_cases} END) AS text"
    version = to_json_scalar(literal(catalogue_version))
    envelope = f"format_string({literal(_EMPTY_DOCUMENT)}, {operation_key(OPERATIONS)}, {version})"
    with scratch_scope():
        chunks = _chunk_entries(
            stage(entries.selectExpr(file_name, "entry_id", entry_json))
        )
        fragments = chunks.union(sets.selectExpr(file_name, "NULL", envelope))
        return write_named_files(fragments, path, "chunk", _write_document)


def _chunk_entries(entries: StagedTable) -> DataFrame:
    """Group each file's entries into numbered chunks of at most `_CHUNK_BYTES` plus one entry."""
    separator = _ENTRY_SEPARATOR + _MEMBER_LINE
    running_bytes = total(f"octet_length(text) + {len(separator)}")
    with_offsets = scan(
        entries.rows,
        ["file_name"],
        ["entry_id", "text"],
        split_hint(entries),
        upto=running_bytes,
    )
    with_chunk_ids = with_offsets.selectExpr("*", f"upto DIV {_CHUNK_BYTES} AS chunk")
    # Force a shuffle, or all of a change set's chunks would be built in the task that numbered them.
    repartitioned = with_chunk_ids.repartition("file_name", "chunk")
    chunk_text = f"array_join(sort_array(collect_list(struct(upto, text))).text, {literal(separator)})"
    return summarise(repartitioned, ["file_name", "chunk"], text=chunk_text)


def _write_document(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    """Write the JSON envelope from the first row, inserting the remaining chunks into its array."""
    fragments = iter_records(batches)
    prefix, _, suffix = next(fragments)["text"].partition("[]")
    stream.write(f"{prefix}[".encode())
    opening, closing = f"{_ENTRY_LINE}{{", ""
    for fragment in fragments:
        stream.write(f"{opening}{_MEMBER_LINE}{fragment['text']}".encode())
        opening = _ENTRY_SEPARATOR
        closing = f"{_ENTRY_LINE}}}{_LIST_LINE}"
    stream.write(f"{closing}]{suffix}".encode())
