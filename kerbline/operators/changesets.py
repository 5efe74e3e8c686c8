"""Duplicate handling, entry ordering and JSON serialisation for changesets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.json_text import to_json_scalar
from kerbline.functions.sql import Sql, literal
from kerbline.operations import (
    CLOSE,
    ID_KEY,
    UPDATE_OPERATIONS,
    Operation,
    DuplicatePolicy,
    validate_id_key,
    operation_in,
    operation_key,
    filter_by_duplicate_policy,
    format_yes_no,
)
from kerbline.operators.frames import first_per_key, summarise
from kerbline.operators.ordered import scan, total
from kerbline.operators.skew import skew_safe_join

DEFAULT_DOCUMENT_SIZE = 1000
# The entry columns that hold an update's new location and new attributes, as JSON text.
UPDATE_PARTS = ("stedfesting", "egenskaper")


class DuplicateEntryError(ValueError):
    """Raised when a close or restore changeset contains the same object more than once."""


def join_set_entries(
    changesets: DataFrame, entries: DataFrame, operations: Sequence[Operation]
) -> DataFrame:
    """Join entries to their changesets, keeping only the given operations."""
    return skew_safe_join(
        entries, changesets.filter(operation_in(operations)), ["changeset_id"]
    )


def _find_duplicate_objects(changesets: DataFrame, entries: DataFrame) -> DataFrame:
    entries_to_check = join_set_entries(
        changesets,
        entries,
        filter_by_duplicate_policy(DuplicatePolicy.REFUSE_OBJECT_TWICE),
    )
    keys = ["changeset_id", "operation", "object_id"]
    return summarise(
        entries_to_check, keys, times="count(*)", first_entry="min(entry_id)"
    ).filter("times > 1")


def find_duplicate_errors(changesets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per rejected changeset, with its duplicate count and first duplicate entry."""
    duplicates = skew_safe_join(
        entries,
        _find_duplicate_objects(changesets, entries),
        ["changeset_id", "object_id"],
    )
    per_changeset = summarise(
        duplicates.filter("entry_id > first_entry"),
        ["changeset_id", "operation"],
        n_duplicates="count(*)",
        entry_id="min(entry_id)",
        object_id="min_by(object_id, entry_id)",
        versjon="min_by(versjon, entry_id)",
    )
    message = (
        "concat('Found a duplicate of ', object_id, '-', versjon, ' in the changeset.')"
    )
    return per_changeset.selectExpr(
        "changeset_id", "operation", "n_duplicates", "entry_id", f"{message} AS message"
    )


def require_no_duplicates(errors: DataFrame) -> None:
    """Raise DuplicateEntryError for the earliest error from `find_duplicate_errors`, if any."""
    if first_error := errors.orderBy("entry_id").first():
        raise DuplicateEntryError(first_error.message)


def find_rejected_sets(changesets: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the changeset_id of each close or restore changeset that has a duplicate object."""
    return (
        _find_duplicate_objects(changesets, entries).select("changeset_id").distinct()
    )


def get_accepted_entries(
    changesets: DataFrame,
    entries: DataFrame,
    operations: Sequence[Operation],
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Like `join_set_entries`, but drop rejected changesets and deduplicate keep-first operations.

    Pass `rejected` to avoid recomputing the rejected changesets.
    """
    if filter_by_duplicate_policy(DuplicatePolicy.REFUSE_OBJECT_TWICE, operations):
        rejected = (
            find_rejected_sets(changesets, entries) if rejected is None else rejected
        )
        changesets = changesets.join(rejected, "changeset_id", "left_anti")
    accepted = join_set_entries(
        changesets, entries, [op for op in operations if op.repeats]
    )
    if filter_by_duplicate_policy(DuplicatePolicy.KEEP_FIRST_PER_VERSION, operations):
        accepted = first_per_key(
            accepted, ["changeset_id", "object_id", "versjon"], "entry_id"
        )
    return accepted


def number_entries(entries: DataFrame, split: bool | None = None) -> DataFrame:
    """Add `pos`, the zero-based index by entry_id within each changeset. For `split`, see `scan`."""
    numbered = scan(
        entries, ["changeset_id"], ["entry_id"], split=split, _number=total()
    )
    return numbered.selectExpr(*entries.columns, "_number - 1 AS pos")


def entry_json_members(
    operation: Operation, id_key: str, key_separator: str = ":"
) -> list[Sql]:
    """Return SQL expressions for an entry's JSON members, in order. Omitted members are null."""
    values = {}
    if operation is CLOSE:
        values["lukkedato"] = to_json_scalar("lukkedato")
    if operation.cascade_key:
        values[operation.cascade_key] = f"""'"', {format_yes_no("kaskade")}, '"'"""
    if operation in UPDATE_OPERATIONS:
        # Values must fit on one line. Line breaks in valid JSON are only ever whitespace.
        values |= {
            column: f"translate({column}, '\\r\\n', '  ')" for column in UPDATE_PARTS
        }
    values |= {
        "typeId": "type_id",
        validate_id_key(id_key): "object_id",
        "versjon": "versjon",
    }
    return [_json_member(key, value, key_separator) for key, value in values.items()]


def _entry_json(operation: Operation, id_key: str) -> Sql:
    return f"concat('{{', concat_ws(',', {', '.join(entry_json_members(operation, id_key))}), '}}')"


def _json_member(key: str, json_value: Sql, key_separator: str = ":") -> Sql:
    """Return SQL for `"key":value`. A null value gives null, so the member is omitted."""
    return f"""concat('"{key}"{key_separator}', {json_value})"""


def _document_json(operations: Sequence[Operation], entries_json: Sql) -> Sql:
    version = _json_member("datakatalogversjon", to_json_scalar("datakatalogversjon"))
    return (
        f"""concat('{{"', {operation_key(operations)}, '":{{"vegobjekter":[', {entries_json},"""
        f""" ']}},', {version}, '}}')"""
    )


def build_documents(
    numbered_entries: DataFrame,
    operations: Sequence[Operation],
    size: int,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Split each changeset into documents of at most `size` entries, which bounds the group size.

    Takes the output of `number_entries` with a `datakatalogversjon` column. Returns changeset_id,
    doc_no, n_entries and the compact JSON `document`.
    """
    when_clauses = " ".join(
        f"WHEN '{op.name}' THEN {_entry_json(op, id_key)}" for op in operations
    )
    serialised = numbered_entries.selectExpr(
        "*", f"CASE operation {when_clauses} END AS entry"
    )
    return build_documents_from_json(serialised, operations, size)


def build_documents_from_json(
    entries: DataFrame, operations: Sequence[Operation], size: int
) -> DataFrame:
    """Like `build_documents`, for numbered rows whose `entry` column is already JSON text."""
    if size < 1:
        raise ValueError("A document must have room for at least one entry")
    keys = ["changeset_id", "operation", "datakatalogversjon"]
    batched = entries.selectExpr(
        *keys, f"int(pos div {size}) AS doc_no", "pos", "entry"
    )
    entries_json = "array_join(sort_array(collect_list(struct(pos, entry))).entry, ',')"
    return summarise(
        batched,
        [*keys, "doc_no"],
        n_entries="int(count(*))",
        document=_document_json(operations, entries_json),
    ).select("changeset_id", "doc_no", "n_entries", "document")


def build_empty_documents(
    changesets: DataFrame, entries: DataFrame, operations: Sequence[Operation]
) -> DataFrame:
    """Build one empty document per changeset that has no entries or whose operation takes none."""
    non_empty_ids = entries.selectExpr("changeset_id", "true AS filled").distinct()
    takes_no_entries = operation_in(op for op in operations if not op.repeats)
    return (
        changesets.filter(operation_in(operations))
        .join(non_empty_ids, "changeset_id", "left")
        .filter(f"filled IS NULL OR {takes_no_entries}")
        .selectExpr(
            "changeset_id",
            "0 AS doc_no",
            "0 AS n_entries",
            f"{_document_json(operations, literal(''))} AS document",
        )
    )


def build_documents_per_type(
    edits: DataFrame,
    operation: Operation,
    catalogue_version: str,
    size: int,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Build documents from one edit per object, with a changeset per type ordered by object_id."""
    entries = edits.selectExpr(
        "*",
        "type_id AS changeset_id",
        "object_id AS entry_id",
        f"{literal(operation.name)} AS operation",
        f"{literal(catalogue_version)} AS datakatalogversjon",
    )
    return build_documents(number_entries(entries), [operation], size, id_key)
