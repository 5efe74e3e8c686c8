"""Jobs that build, validate and save change sets.

The save jobs write the `entries` table, plus the same entries in the same order as JSON documents
of at most `document_size` entries (see `sinks.documents`). Each document includes the catalogue
version in effect when its change set was created, and stores object IDs under `id_key`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import parse_date
from kerbline.functions.json_text import is_json_container
from kerbline.functions.sql import all_of, literal
from kerbline.operations import (
    CLOSE,
    ID_KEY,
    LIFECYCLE_OPERATIONS,
    OPERATIONS,
    REMOVE,
    RESTORE,
    UPDATE_OPERATIONS,
    OPERATIONS_WITHOUT_ENTRIES,
    Operation,
    DuplicatePolicy,
    operation_in,
    operation_key,
    get_operation,
    filter_by_duplicate_policy,
    format_yes_no,
)
from kerbline.operators import changesets
from kerbline.operators.catalogue import (
    DEFAULT_CATALOGUE_VERSION,
    with_catalogue_version,
)
from kerbline.operators.changesets import DEFAULT_DOCUMENT_SIZE
from kerbline.operators.frames import summarise
from kerbline.operators.skew import has_large_group, skew_safe_join
from kerbline.operators.versions import VALIDITY_PERIOD, get_current_rows
from kerbline.scratch import stage
from kerbline.sinks.documents import publish_documents
from kerbline.sinks.outputs import JobOutput, resolve_output_dir
from kerbline.sinks.set_files import write_set_files
from kerbline.sources.set_files import read_set_files
from kerbline.sources.tables import read_tables

_PARTS_ARE_JSON = all_of(
    f"{part} IS NULL OR {is_json_container(part)}" for part in changesets.UPDATE_PARTS
)
_IS_INVALID_UPDATE = f"({operation_in(UPDATE_OPERATIONS)} AND NOT {_PARTS_ARE_JSON})"


def save_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    operations: tuple[str, ...] = tuple(operation.name for operation in OPERATIONS),
    strict: bool = False,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    file_per_document: bool = False,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Validate and save the change sets for the given operations and return the saved entries.

    A close or restore set with duplicate objects is listed in `refused` and not saved; with
    `strict`, it fails the job before anything is written. Other sets are deduplicated by object
    version, keeping the first entry. Updates whose location or attributes aren't valid JSON are
    written to `not_saved`.
    """
    selected_ops = [get_operation(name) for name in operations]
    tables = read_tables(
        spark, data_dir, "change_sets", "change_entries", "catalogue_versions"
    )
    all_sets, entries, catalogue_versions = tables
    sets = all_sets.filter(operation_in(selected_ops))
    if strict:
        changesets.require_no_duplicates(
            changesets.find_duplicate_errors(sets, entries)
        )

    layout = _layout(document_size, file_per_document, id_key)
    output = JobOutput(
        out_dir, "save_changesets", tables, operations=operations, **layout
    )
    rejected = None
    if filter_by_duplicate_policy(DuplicatePolicy.REFUSE_OBJECT_TWICE, selected_ops):
        rejected = output.set_aside(
            "refused", changesets.find_duplicate_errors(sets, entries)
        )

    sets = with_catalogue_version(sets, catalogue_versions, "created_at").drop(
        "created_at"
    )
    accepted = changesets.get_accepted_entries(
        sets, entries, selected_ops, rejected
    ).drop("added_at")
    if set(selected_ops) & set(UPDATE_OPERATIONS):
        output.set_aside("not_saved", accepted.filter(_IS_INVALID_UPDATE))
        accepted = accepted.filter(f"NOT {_IS_INVALID_UPDATE}")

    numbered = changesets.number_entries(
        accepted, has_large_group(entries, ["changeset_id"])
    )
    saved = output.table("entries", numbered)
    documents = changesets.build_documents(saved, selected_ops, document_size, id_key)
    empty_documents = changesets.build_empty_documents(sets, entries, selected_ops)
    publish_documents(output, documents.union(empty_documents), file_per_document)
    return saved


def _layout(document_size: int, file_per_document: bool, id_key: str) -> dict:
    return dict(
        document_size=document_size, file_per_document=file_per_document, id_key=id_key
    )


def _save_lifecycle_changesets(
    operation: Operation,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    **options,
) -> DataFrame:
    saved = save_changesets(
        spark, data_dir, out_dir, operations=(operation.name,), **options
    )
    return saved.selectExpr(
        "changeset_id",
        "pos",
        *(["lukkedato"] if operation is CLOSE else []),
        f"{format_yes_no('kaskade')} AS {operation.cascade_key}",
        "type_id",
        "object_id",
        "versjon",
        "datakatalogversjon",
    )


def close_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    file_per_document: bool = False,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Save the change sets that close objects, rejecting any set with duplicate objects."""
    layout = _layout(document_size, file_per_document, id_key)
    return _save_lifecycle_changesets(
        CLOSE, spark, data_dir, out_dir, strict=strict, **layout
    )


def restore_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    file_per_document: bool = False,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Save the change sets that restore closed objects, rejecting any with duplicate objects."""
    layout = _layout(document_size, file_per_document, id_key)
    return _save_lifecycle_changesets(
        RESTORE, spark, data_dir, out_dir, strict=strict, **layout
    )


def remove_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    file_per_document: bool = False,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Save the change sets that remove object versions, keeping the first of any duplicates."""
    layout = _layout(document_size, file_per_document, id_key)
    return _save_lifecycle_changesets(REMOVE, spark, data_dir, out_dir, **layout)


def update_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    file_per_document: bool = False,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Save the full and partial update sets and return their entries with a `saved` flag."""
    layout = _layout(document_size, file_per_document, id_key)
    output_dir = resolve_output_dir(spark, out_dir, "update_changesets")
    op_names = [op.name for op in UPDATE_OPERATIONS]
    saved = save_changesets(
        spark, data_dir, output_dir, operations=tuple(op_names), **layout
    )
    # Rejected entries are never assigned a position in a document, so their `pos` is read as null.
    not_saved = spark.read.schema(saved.schema).parquet(f"{output_dir}/not_saved")
    return saved.union(not_saved).selectExpr(
        "changeset_id",
        "object_id",
        "versjon",
        "entry_id",
        f"{operation_key(UPDATE_OPERATIONS)} AS operation_key",
        "type_id",
        *changesets.UPDATE_PARTS,
        "pos IS NOT NULL AS saved",
        "datakatalogversjon",
    )


def changeset_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    document_size: int = 100,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
    file_per_document: bool = False,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Serialise all non-update sets to documents for one catalogue version and return them.

    A set with no entries produces one empty document; a rejected set produces none.
    """
    operations = (*LIFECYCLE_OPERATIONS, *OPERATIONS_WITHOUT_ENTRIES)
    all_sets, entries = read_tables(spark, data_dir, "change_sets", "change_entries")
    output = JobOutput(
        out_dir,
        "changeset_documents",
        [all_sets, entries],
        document_size=document_size,
        catalogue_version=catalogue_version,
        file_per_document=file_per_document,
        id_key=id_key,
    )
    sets = all_sets.selectExpr(
        "*", f"{literal(catalogue_version)} AS datakatalogversjon"
    )
    numbered = changesets.number_entries(
        changesets.get_accepted_entries(sets, entries, operations),
        has_large_group(entries, ["changeset_id"]),
    )
    documents = changesets.build_documents(numbered, operations, document_size, id_key)
    empty_documents = changesets.build_empty_documents(sets, entries, operations)
    return publish_documents(
        output, documents.union(empty_documents), file_per_document
    )


def changeset_files_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    id_key: str = "vegobjektId",
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
) -> DataFrame:
    """Write each set to a single `sets/<changeset_id>.json` file for submission and read it back.

    `id_key` is the object ID key that the submitting client expects. Sets and entries are validated
    as in `save_changesets`, which documents `refused` and `not_saved`. The returned entries are
    read only from the files (see `sources.set_files`); unreadable files are listed in `unreadable`.
    """
    sets, entries = tables = read_tables(
        spark, data_dir, "change_sets", "change_entries"
    )
    layout = dict(id_key=id_key, catalogue_version=catalogue_version)
    output = JobOutput(out_dir, "changeset_files_round_trip", tables, **layout)
    rejected = output.set_aside(
        "refused", changesets.find_duplicate_errors(sets, entries)
    )
    accepted = stage(
        changesets.get_accepted_entries(sets, entries, OPERATIONS, rejected)
    ).rows
    output.set_aside("not_saved", accepted.filter(_IS_INVALID_UPDATE))
    valid_sets = sets.filter(operation_in(OPERATIONS)).join(
        rejected, "changeset_id", "left_anti"
    )
    valid_entries = accepted.filter(f"NOT {_IS_INVALID_UPDATE}")
    output.publish(
        "sets", partial(write_set_files, valid_sets, valid_entries, **layout)
    )

    loaded, unreadable = read_set_files(spark, output.path("sets"), id_key)
    output.set_aside("unreadable", unreadable)
    return loaded


def changeset_duplicate_errors(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the close and restore sets with duplicate objects; with `strict`, raise on any."""
    sets, entries = read_tables(spark, data_dir, "change_sets", "change_entries")
    errors = changesets.find_duplicate_errors(sets, entries)
    if strict:
        changesets.require_no_duplicates(errors)
    return errors


def changeset_precheck(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each entry against its object's current row to catch rejections before submission.

    Entries whose `verdict` isn't 'ok' are written to `quarantine`.
    """
    tables = read_tables(
        spark, data_dir, "change_sets", "change_entries", "road_objects"
    )
    sets, entries, objects = tables
    output = JobOutput(out_dir, "changeset_precheck", tables)
    current_objects = get_current_rows(objects, **VALIDITY_PERIOD).selectExpr(
        "object_id",
        "type_id AS current_type",
        "versjon AS current_versjon",
        *VALIDITY_PERIOD,
    )
    is_close = operation_in([CLOSE])
    is_restore = operation_in([RESTORE])
    close_date = parse_date("lukkedato")
    verdict = f"""CASE
        WHEN operation IS NULL THEN 'no_set'
        WHEN current_type IS NULL THEN 'unknown_object'
        WHEN current_type != type_id THEN 'wrong_type'
        WHEN NOT current_versjon <=> versjon THEN 'not_current'
        WHEN {is_close} AND end_day IS NOT NULL THEN 'already_closed'
        WHEN {is_restore} AND end_day IS NULL THEN 'not_closed'
        WHEN {is_close} AND ({close_date} IS NULL OR {close_date} < start_day) THEN 'bad_date'
        ELSE 'ok' END"""
    entries_with_sets = skew_safe_join(entries, sets, ["changeset_id"], "left")
    verdicts = output.table(
        "verdicts",
        skew_safe_join(
            entries_with_sets, current_objects, ["object_id"], "left"
        ).selectExpr(*entries.columns, "current_versjon", f"{verdict} AS verdict"),
    )
    output.set_aside("quarantine", verdicts.filter("verdict != 'ok'"))
    return verdicts.select("entry_id", "changeset_id", "current_versjon", "verdict")


def changeset_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object versions targeted by multiple sets, with the earliest and latest set of each."""
    sets, entries = read_tables(spark, data_dir, "change_sets", "change_entries")
    version_keys = ["object_id", "versjon"]
    edits = skew_safe_join(
        entries.select(*version_keys, "changeset_id").distinct(), sets, ["changeset_id"]
    )
    return summarise(
        edits,
        version_keys,
        n_sets="count(*)",
        operations="sort_array(collect_set(operation))",
        first_changeset_id="min(struct(created_at, changeset_id)).changeset_id",
        last_changeset_id="max(struct(created_at, changeset_id)).changeset_id",
    ).filter("n_sets > 1")
