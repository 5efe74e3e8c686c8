"""Tests for the documents and reports written by changeset jobs. Truncated JSON is synthetic."""

import json

import pytest

from kerbline.operators.catalogue import with_catalogue_version
from kerbline.operators.changesets import DuplicateEntryError
from kerbline.plans import changesets, repairs, submissions
from kerbline.sources.documents import (
    explode_document_entries,
    parse_documents,
    read_document_files,
)
from kerbline.sources.tables import read_tables
from tests.builders import (
    timestamp_at,
    make_changeset,
    make_entry,
    read_json_lines,
    read_parquet_rows,
)


def test_close_document_matches_service_format(spark, tables, out):
    data_dir = tables(
        change_sets=[make_changeset(1, "Lukk")],
        change_entries=[make_entry(1, 1, 12342, kaskade=True, lukkedato="2020-10-10")],
    )
    changesets.close_changesets(spark, data_dir, str(out))
    assert "".join(
        part.read_text() for part in out.glob("documents.json/part-*.jsonl")
    ) == (
        '{"lukk":{"vegobjekter":[{"lukkedato":"2020-10-10","kaskadelukking":"JA","typeId":50,'
        '"objektId":12342,"versjon":1}]},"datakatalogversjon":"2.41"}\n'
    )


@pytest.fixture
def one_refused_set(tables) -> str:
    return tables(
        change_sets=[
            make_changeset(1, "Gjenopprett"),
            make_changeset(2, "Gjenopprett"),
        ],
        change_entries=[
            make_entry(1, 1, 7),
            make_entry(2, 1, 8),
            make_entry(3, 1, 7, versjon=2),
            make_entry(4, 2, 7),
        ],
    )


def test_rejected_changeset_is_reported_and_produces_no_document(
    spark, one_refused_set, out
):
    for _ in range(2):
        changesets.restore_changesets(spark, one_refused_set, str(out))
    (document,) = read_json_lines(out / "documents.json")
    assert document["gjenopprett"]["vegobjekter"] == [
        {"kaskadegjenoppretting": "NEI", "typeId": 50, "objektId": 7, "versjon": 1}
    ]
    assert [row["changeset_id"] for row in read_parquet_rows(out / "refused")] == [1]


def test_strict_mode_fails_before_anything_is_written(spark, one_refused_set, out):
    message = r"^Found a duplicate of 7-2 in the changeset\.$"
    with pytest.raises(DuplicateEntryError, match=message):
        changesets.restore_changesets(spark, one_refused_set, str(out), strict=True)
    with pytest.raises(DuplicateEntryError, match=message):
        changesets.changeset_duplicate_errors(spark, one_refused_set, strict=True)
    assert not out.exists()


def test_updates_embed_json_fields_and_quarantine_malformed_entries(spark, tables, out):
    data_dir = tables(
        change_sets=[make_changeset(1, "DelvisOppdater")],
        change_entries=[
            make_entry(1, 1, 7, stedfesting='{\n "punkt": "å\\n"\r\n}'),
            make_entry(2, 1, 7, egenskaper="[]"),
            make_entry(3, 1, 8, egenskaper='[{"cut'),
            make_entry(4, 1, 9, egenskaper="[1]"),
        ],
    )
    changesets.update_changesets(spark, data_dir, str(out))
    (document,) = read_json_lines(out / "documents.json")
    assert document["delvisOppdater"]["vegobjekter"] == [
        {"stedfesting": {"punkt": "å\n"}, "typeId": 50, "objektId": 7, "versjon": 1},
        {"egenskaper": [1], "typeId": 50, "objektId": 9, "versjon": 1},
    ]
    assert [row["entry_id"] for row in read_parquet_rows(out / "not_saved")] == [3]


def test_large_changeset_is_split_into_ordered_documents(
    spark, tables, out, either_size
):
    data_dir = tables(
        change_sets=[make_changeset(1, "Fjern"), make_changeset(2, "Korriger")],
        change_entries=[make_entry(1000 - n, 1, n) for n in range(205)]
        + [make_entry(1, 2, 1)],
    )
    changesets.changeset_documents(
        spark, data_dir, str(out), catalogue_version="3.0", file_per_document=True
    )
    documents_dir = out / "documents.json"
    batches = [
        document["fjern"]["vegobjekter"]
        for document in read_json_lines(documents_dir / "changeset_id=1")
    ]
    assert [len(batch) for batch in batches] == [100, 100, 5]
    assert [edit["objektId"] for batch in batches for edit in batch] == list(
        range(205)
    )[::-1]
    assert read_json_lines(documents_dir / "changeset_id=2/doc_no=0") == [
        {"korriger": {"vegobjekter": []}, "datakatalogversjon": "3.0"}
    ]


def test_default_layout_preserves_changeset_and_entry_order(
    spark, tables, out, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    data_dir = tables(
        change_sets=[make_changeset(2, "Fjern"), make_changeset(1, "Fjern")],
        change_entries=[make_entry(n, 1, -n) for n in range(6000)]
        + [make_entry(-1, 2, 5)],
    )
    changesets.remove_changesets(spark, data_dir, str(out))
    batches = [
        document["fjern"]["vegobjekter"]
        for document in read_json_lines(out / "documents.json")
    ]
    assert [edit["objektId"] for batch in batches for edit in batch] == [
        *range(0, -6000, -1),
        5,
    ]
    assert len(list(out.glob("documents.json/part-*"))) > 1
    document_keys = {
        (row["changeset_id"], row["doc_no"])
        for row in read_parquet_rows(out / "documents")
    }
    assert document_keys == {*((1, doc_no) for doc_no in range(6)), (2, 0)}


@pytest.mark.parametrize("file_per_document", [False, True])
def test_document_scan_reads_job_output(spark, tables, out, file_per_document):
    data_dir = tables(
        change_sets=[make_changeset(1, "Lukk")],
        change_entries=[
            make_entry(n, 1, 10 + n, lukkedato=' "å"\\\x1f\n') for n in range(3)
        ],
    )
    layout = {
        "document_size": 2,
        "file_per_document": file_per_document,
        "id_key": "id",
    }
    changesets.close_changesets(spark, data_dir, str(out), **layout)
    documents_dir = out / "documents.json"
    documents = [
        json.loads(file.read_text())
        for file in sorted(documents_dir.rglob("part-*.json"))
    ]
    assert [doc["lukk"]["vegobjekter"][0]["id"] for doc in documents] == [
        10,
        12,
    ] * file_per_document
    scanned_df = submissions.changeset_document_scan(
        spark, "", f"{out}/scan", documents=str(documents_dir), id_key="id"
    )
    assert sorted(scanned_df.select("object_id", "pos", "lukkedato").collect()) == [
        (10 + n, n % 2, ' "å"\\\x1f\n') for n in range(3)
    ]


def test_entries_round_trip_through_saved_documents(spark, unruly_dir, out):
    saved_df = changesets.save_changesets(spark, unruly_dir, str(out), document_size=7)
    files_df = read_document_files(spark, f"{out}/documents.json")
    parsed_df = parse_documents(files_df)
    assert parsed_df.filter("content IS NULL").isEmpty()
    common_columns = ["type_id", "object_id", "versjon", "datakatalogversjon"]
    reloaded_df = explode_document_entries(parsed_df).select(*common_columns, "pos")
    assert sorted(reloaded_df.collect()) == sorted(
        saved_df.selectExpr(*common_columns, "pos % 7").collect()
    )


def test_unknown_operation_raises_value_error(spark, unruly_dir):
    with pytest.raises(ValueError, match="lukk"):
        changesets.save_changesets(spark, unruly_dir, operations=("lukk",))


@pytest.mark.parametrize("inline_up_to", [0, 1000])
def test_latest_lookup_determines_catalogue_version(spark, tables, inline_up_to):
    responses = [(10, 200, '{"versjon":"a"}'), (10, 200, '{"versjon":"b"}')]
    responses += [(20, 503, '{"versjon":"c"}')]
    responses += [(30, 200, '{"versjon":"d"}'), (40, 200, '{"versjon":"e')]
    data_dir = tables(
        change_sets=[
            make_changeset(minute, "Lukk", minute) for minute in (9, 10, 19, 20, 35, 99)
        ],
        catalogue_versions=[
            {
                "lookup_id": n,
                "fetched_at": timestamp_at(minute),
                "status": status,
                "body": body,
            }
            for n, (minute, status, body) in enumerate(responses)
        ],
    )
    changesets_df, lookups_df = read_tables(
        spark, data_dir, "change_sets", "catalogue_versions"
    )
    rows = sorted(
        with_catalogue_version(
            changesets_df, lookups_df, "created_at", inline_up_to
        ).collect()
    )
    assert [row.datakatalogversjon for row in rows] == [
        "2.41",
        "b",
        "b",
        "2.41",
        "d",
        "2.41",
    ]


def edits_by_object(output_dir, operation_key: str) -> dict:
    batches = [
        document[operation_key]["vegobjekter"]
        for document in read_json_lines(output_dir / "documents.json")
    ]
    assert all(len({edit["typeId"] for edit in edits}) == 1 for edits in batches)
    edits_by_id = {edit["objektId"]: edit for edits in batches for edit in edits}
    assert len(edits_by_id) == sum(map(len, batches)) > 0
    return edits_by_id


def test_orphans_are_closed_once_in_single_type_documents(spark, unruly_dir, out):
    orphans_df = repairs.orphan_close_changesets(
        spark, unruly_dir, str(out), document_size=2
    )
    edits = edits_by_object(out, "lukk")
    assert {
        object_id: (edit["lukkedato"], edit["kaskadelukking"])
        for object_id, edit in edits.items()
    } == {
        row.object_id: (row.lukkedato, row.kaskadelukking)
        for row in orphans_df.collect()
    }


def test_outlines_are_converted_to_area_attribute_updates(spark, unruly_dir, out):
    polygons = repairs.outline_polygon_updates(spark, unruly_dir, str(out)).collect()
    edits = edits_by_object(out, "delvisOppdater")
    assert {object_id: edit["egenskaper"] for object_id, edit in edits.items()} == {
        row.object_id: [{"typeId": row.attribute_id, "verdi": [row.polygon_wkt]}]
        for row in polygons
    }
    reasons = {row["reason"] for row in read_parquet_rows(out / "not_converted")}
    assert reasons == {"not_line", "endpoints_too_far", "not_valid"}


def test_invalid_entries_are_quarantined_with_verdict(spark, unruly_dir, out):
    results = changesets.changeset_precheck(spark, unruly_dir, str(out)).collect()
    failures = {row.entry_id: row.verdict for row in results if row.verdict != "ok"}
    assert {
        row["entry_id"]: row["verdict"] for row in read_parquet_rows(out / "quarantine")
    } == failures


def test_malformed_documents_are_quarantined(spark, tables, out):
    valid_json = json.dumps({"fjern": {"vegobjekter": [{"objektId": 1}]}}, indent=4)
    documents = {
        "whole": valid_json,
        "cut": valid_json[:-2],
        "list": f"[{valid_json}]",
        "empty": "",
        "null": None,
    }
    rows = [{"request_id": name, "document": text} for name, text in documents.items()]
    scanned_df = submissions.changeset_document_scan(
        spark, tables(submissions=rows), str(out)
    )
    assert [row.request_id for row in scanned_df.collect()] == ["whole"]
    assert {row["request_id"] for row in read_parquet_rows(out / "unreadable")} == set(
        documents
    ) - {"whole"}
