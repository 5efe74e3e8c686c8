"""Incremental updates to the stored object versions and road network.

Each merge targets a `KeyedTable` in `store_dir`, which defaults to the `store` directory of the
job output. A new store is first initialised from the registry table. Pass the same `store_dir`
to later runs to keep updating that store. Merging the same input is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kerbline.functions.roads import is_drivable
from kerbline.functions.sql import Sql, all_of
from kerbline.operations import CLOSE, REMOVE, RESTORE
from kerbline.operators.changesets import get_accepted_entries, join_set_entries
from kerbline.operators.flatten import leaf_paths
from kerbline.operators.frames import first_per_key, summarise, union
from kerbline.operators.requests import parse_request
from kerbline.operators.versions import get_full_latest_rows_per_version
from kerbline.schemas import OBJECT, OBJECT_SECTIONS, SEGMENT
from kerbline.scratch import stage
from kerbline.session import rows_per_task
from kerbline.sinks.indexed_store import (
    INDEX_KEYS,
    IndexedStore,
    open_store,
    publish_store,
)
from kerbline.sinks.keyed_table import KeyedTable, insert_or_replace_older
from kerbline.sinks.outputs import JobOutput, resolve_output_dir
from kerbline.sources.pages import LATEST_ELEMENT_ORDER, elements, parse_pages
from kerbline.sources.tables import read_table, read_tables

_VERSION_KEYS = ["object_id", "versjon"]
_STORE_COLUMNS = (
    "id AS object_id",
    "metadata.versjon",
    "type_id",
    "fetched_at",
    *OBJECT_SECTIONS,
)
_EDIT_ACTIONS = {CLOSE: "closed", RESTORE: "restored", REMOVE: "deleted"}


def _open_store(path: str, initial: DataFrame, keys: list[str]) -> KeyedTable:
    store = KeyedTable(path, initial, keys)
    if store.next_commit() == 0:
        store.commit(0, initial, action="'inserted'")
    return store


def _open_version_store(path: str, objects: DataFrame) -> KeyedTable:
    versions = get_full_latest_rows_per_version(
        objects.filter("metadata.versjon IS NOT NULL")
    )
    return _open_store(path, versions.selectExpr(*_STORE_COLUMNS), _VERSION_KEYS)


def _get_commit_result(store: KeyedTable, number: int, *columns: Sql) -> DataFrame:
    """Return the keys, action and `columns` of all rows after a commit, plus those it deleted."""
    rows = union(
        [
            store.read(before=number + 1),
            store.changes(number).filter("action = 'deleted'"),
        ]
    )
    action_expr = f"IF(commit_no = {number}, action, 'kept') AS action"
    return rows.selectExpr(*store.keys, action_expr, *columns)


def object_store_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert objects from landed pages into the version store.

    New versions are inserted. An existing version is updated only if the incoming record has a
    later modification time. Records with a null id or version are quarantined.
    """
    objects, responses = read_tables(spark, data_dir, "road_objects", "object_pages")
    output = JobOutput(
        out_dir, "object_store_merge", [objects, responses], store_dir=store_dir
    )
    store = _open_version_store(store_dir or output.path("store"), objects)

    incoming = stage(
        elements(parse_pages(responses, OBJECT), "page_id", "type_id", "fetched_at")
    ).rows
    has_null_key = "id IS NULL OR metadata.versjon IS NULL"
    output.set_aside("quarantine", union([objects, incoming]).filter(has_null_key))

    latest = first_per_key(
        incoming.filter(f"NOT ({has_null_key})"),
        ["id", "metadata.versjon"],
        LATEST_ELEMENT_ORDER,
    )
    commit_number = store.next_commit()
    upsert_action = insert_or_replace_older("metadata.sist_modifisert")
    store.merge(commit_number, latest.selectExpr(*_STORE_COLUMNS), upsert_action)
    date_cols = ("metadata.startdato", "metadata.sluttdato", "metadata.sist_modifisert")
    return _get_commit_result(store, commit_number, "type_id", *date_cols)


def segment_store_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge segments from landed pages into the stored drivable network.

    Based on its latest delivery, a segment is inserted if it is new and drivable, deleted if it is
    no longer drivable, or updated if any field changed. Segments with a null id are quarantined.
    """
    segments, responses = read_tables(spark, data_dir, "road_segments", "segment_pages")
    output = JobOutput(
        out_dir, "segment_store_merge", [segments, responses], store_dir=store_dir
    )
    drivable_segments = segments.filter(is_drivable()).distinct()
    store = _open_store(
        store_dir or output.path("store"), drivable_segments, ["segment_id"]
    )

    incoming = stage(
        elements(parse_pages(responses, SEGMENT), "page_id", "fetched_at")
    ).rows
    output.set_aside("quarantine", incoming.filter("segment_id IS NULL"))

    latest = first_per_key(
        incoming.filter("segment_id IS NOT NULL"), store.keys, LATEST_ELEMENT_ORDER
    )
    fields = [".".join(path) for path in leaf_paths(segments.schema)]
    is_unchanged = all_of(f"new.{field} <=> old.{field}" for field in fields)
    incoming_is_drivable = is_drivable("new.vegsystemreferanse.vegsystem")
    commit_number = store.next_commit()
    store.merge(
        commit_number,
        latest.select(*SEGMENT),
        f"""CASE WHEN old.action IS NULL THEN IF({incoming_is_drivable}, 'inserted', NULL)
                 WHEN NOT {incoming_is_drivable} THEN 'deleted'
                 WHEN NOT {is_unchanged} THEN 'updated' END""",
    )
    return _get_commit_result(
        store, commit_number, "vegsystemreferanse.vegsystem.fase", "sluttdato", "lengde"
    )


def apply_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Apply close, restore and remove change sets to the version store without downloading again.

    Removals take precedence. Otherwise, the most recently added entry for each version is applied.
    Rejected change sets are skipped, and changes do not cascade.
    """
    tables = read_tables(
        spark, data_dir, "road_objects", "change_sets", "change_entries"
    )
    objects, change_sets, entries = tables
    output = JobOutput(out_dir, "apply_changesets", tables, store_dir=store_dir)
    store = _open_version_store(store_dir or output.path("store"), objects)

    removals = join_set_entries(change_sets, entries, [REMOVE])
    applicable_entries = union(
        [get_accepted_entries(change_sets, entries, [CLOSE, RESTORE]), removals]
    )
    precedence = f"operation = '{REMOVE.name}' AS removes, added_at, entry_id"
    edits = summarise(
        applicable_entries,
        _VERSION_KEYS,
        edit=f"max(struct({precedence}, operation, lukkedato))",
    )
    close_date = expr(f"IF(edit.operation = '{CLOSE.name}', edit.lukkedato, NULL)")
    edited_versions = (
        store.read()
        .join(stage(edits).rows, _VERSION_KEYS)
        .withColumn("metadata", col("metadata").withField("sluttdato", close_date))
    )
    when_clauses = " ".join(
        f"WHEN '{op.name}' THEN '{action}'" for op, action in _EDIT_ACTIONS.items()
    )
    commit_number = store.next_commit()
    store.commit(
        commit_number, edited_versions, action=f"CASE edit.operation {when_clauses} END"
    )
    return _get_commit_result(store, commit_number, "metadata.sluttdato").replace(
        "deleted", "removed", "action"
    )


def _publish_road_objects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    rows_per_file: int | None = None,
) -> IndexedStore:
    objects = read_table(spark, data_dir, "road_objects")
    store_dir = resolve_output_dir(spark, out_dir, "indexed_store")
    return publish_store(objects, store_dir, rows_per_file or rows_per_task(spark))


def indexed_store_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Publish all stored versions, indexed by type, area, road and period, and return the index.

    Each partition holds the rows for one type and one list of counties. Its `end_day` is null if
    any row is open. Publishing changed deliveries to the same directory replaces the store
    atomically.
    """
    index = _publish_road_objects(spark, data_dir, out_dir, rows_per_file).index()
    date_exprs = (
        f"string({column}) AS {column}" for column in ("first_day", "end_day")
    )
    return index.selectExpr(
        *INDEX_KEYS, "n_versions", "n_current", "kommuner", "roads", *date_exprs
    )


def indexed_store_request(
    spark: SparkSession,
    data_dir: str,
    *,
    request: str = "fylke=50&tidspunkt=2015-01-01",
    type_id: int | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Run a request against an indexed store, skipping files that cannot contain a match.

    If `store_dir` is not set, a store is published first. Returns each version's validity period
    and geometry.
    """
    store = (
        open_store(spark, store_dir)
        if store_dir
        else _publish_road_objects(spark, data_dir, None)
    )
    versions = store.select(type_id, **parse_request(request) | {"inkluder": None})
    version_cols = ("metadata.versjon", "metadata.startdato", "metadata.sluttdato")
    return versions.selectExpr(
        "id AS object_id", "row_id", "type_id", *version_cols, "geometri.wkt"
    )
