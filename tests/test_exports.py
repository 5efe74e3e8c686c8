"""Tests for the files written by the export jobs."""

import json
import logging
import random
from pathlib import Path

import pytest

from kerbline.filesystem import OwnFolder
from kerbline.operators.features import (
    ColumnGroups,
    build_feature_table,
    collect_type_labels,
)
from kerbline.operators.flatten import flatten
from kerbline.operators.versions import get_full_current_rows
from kerbline.plans import downloads, exports, feature_tables, stores
from kerbline.session import ROWS_PER_TASK
from kerbline.sinks.formats import read_export, resolve_format, write_export
from kerbline.sources.tables import read_catalogue, read_tables
from kerbline.streaming.downloads import stream_object_ingest
from tests.builders import (
    read_csv_parts,
    read_csv_table,
    make_delivery,
    make_page_body,
    read_parquet_rows,
    load_report,
    make_response,
    segment,
)
from tests.comparison import assert_same_rows

BASE_COLUMNS = [
    "objektId",
    "VT_ID",
    "VT_Navn",
    "Versjon",
    "Startdato",
    "Sluttdato",
    "Sist_modifisert",
]
CATALOGUE_ENTRY = {
    "navn": "Kant",
    "egenskapstyper": [
        {"id": 2, "navn": "Høyde, m."},
        {"id": 100000, "navn": "Skjult"},
        {"id": 1, "navn": "Geometri, linje"},
    ],
    "relasjonstyper": {"barn": [{"innhold": {"type": {"id": 603, "navn": "Stolpe"}}}]},
}
EDGE_OBJECT = {
    "id": 2**40,
    "metadata": {"versjon": 3},
    "egenskaper": [{"id": 2, "verdi": 1.5}, {"id": 1, "kvalitet": {"nøyaktighet": 5}}],
    "relasjoner": {"barn": [{"type": {"id": 603}, "vegobjekter": [7, 8]}]},
    "lokasjon": {"vegsystemreferanser": [{"kortform": "EV6; S1", "strekning": {}}]},
}


@pytest.fixture
def one_download(tables) -> str:
    return tables(
        catalogue_types=[{"type_id": 487, **CATALOGUE_ENTRY}],
        object_pages=[
            make_response(1, make_page_body([EDGE_OBJECT], "page/2")),
            make_response(2, make_page_body([{"id": 2}, {"id": 3}], None)),
            make_response(0, None, request_url="page/2", status=503),
            make_response(3, None, download_id=2, status=503),
        ],
    )


def test_feature_table_has_column_groups_in_order(spark, one_download, out):
    result_df = feature_tables.feature_table_export(spark, one_download, str(out))
    header, (record,) = read_csv_table(out / "features_487.csv")
    assert header[:9] == [*BASE_COLUMNS, "ET_2.Høyde, m.", "ET_1.Geometri, linje"]
    assert header[17:20] == [
        "ET_1.Geometri, linje.Høydereferanse",
        "Barn_603.Stolpe",
        "Kommuner",
    ]
    assert (len(header), header[-5]) == (7 + 11 + 1 + 20 + 5, "Geometri")
    assert {name: cell for name, cell in zip(header, record, strict=True) if cell} == {
        "objektId": str(2**40),
        "Versjon": "3",
        "ET_2.Høyde, m.": "1.5",
        "ET_1.Geometri, linje.Nøyaktighet": "5",
        "Barn_603.Stolpe": "[7,8]",
        "Vegsystemreferanser": '["EV6; S1"]',
        "Strekning": "true",
        "Kryssystem": "false",
        "Sideanlegg": "false",
        **dict.fromkeys(["Vegkategorier", "Vegfaser", "Vegnumre"], "[null]"),
        **dict.fromkeys(["Vegsystemreferanseretning", "Sideposisjoner"], "[null]"),
    }
    assert result_df.select("et_48701", "barn_603", "barn_613").collect() == [
        (None, [7, 8], None)
    ]
    assert load_report(out / "features_487.csv") == {
        "fetched": 3,
        "pages_used": 1,
        "pages_left_out": 1,
        "pages_failed": 1,
        "elements_left_out": 2,
        "success": True,
    }


@pytest.mark.parametrize("neighbour", ["1", "3.50"])
def test_nested_values_are_preserved_regardless_of_other_page_values(
    spark, tables, out, neighbour
):
    nested_json = '[{"id":9,"verdi":2.5},{"x":12345678.90,"lengde":1.0e0}]'
    objects = [
        {
            "id": n,
            "metadata": {"versjon": 1},
            "egenskaper": [{"id": 2, "verdi": f"@{n}"}],
        }
        for n in (1, 2)
    ]
    body = (
        make_page_body(objects, "page/2")
        .replace('"@1"', nested_json)
        .replace('"@2"', neighbour)
    )
    data_dir = tables(
        catalogue_types=[{"type_id": 487, **CATALOGUE_ENTRY}],
        object_pages=[make_response(1, body)],
    )
    for job, table_path in (
        (downloads.page_objects_scan, "objects"),
        (stores.object_store_merge, "store/*1-changes/part=*"),
        (stream_object_ingest, "objects"),
    ):
        job(spark, data_dir, output_dir := f"{out}/{job.__name__}")
        stored_df = spark.read.parquet(f"{output_dir}/{table_path}").selectExpr(
            "egenskaper[0].verdi"
        )
        assert sorted(stored_df.collect()) == [(neighbour,), (nested_json,)]
    feature_tables.feature_table_export(spark, data_dir, str(out))
    records = read_csv_table(out / "features_487.csv")[1]
    assert sorted(record[len(BASE_COLUMNS)] for record in records) == [
        neighbour,
        nested_json,
    ]


def test_request_filters_feature_table_built_from_landed_pages(spark, tables, out):
    objects = [
        {
            "id": object_id,
            "metadata": {"versjon": version},
            "lokasjon": {"fylker": [county]},
        }
        for object_id, version, county in [
            (1, 1, 50),
            (1, 2, 34),
            (2, 1, 34),
            (2, 2, 50),
        ]
    ]
    data_dir = tables(
        object_pages=[make_response(1, make_page_body(objects, "page/2"))]
    )
    for all_versions, expected in (("false", [(2, 2)]), ("true", [(1, 1), (2, 2)])):
        request = f"fylke=50&inkluder=metadata&alle_versjoner={all_versions}"
        output_dir = out / all_versions
        result_df = feature_tables.feature_table_export(
            spark, data_dir, str(output_dir), request=request
        )
        assert sorted(result_df.select("object_id", "versjon").collect()) == expected
        header, records = read_csv_table(output_dir / "features_487.csv")
        assert (header, len(records)) == (BASE_COLUMNS, len(expected))


def test_page_objects_export_includes_all_field_paths(spark, tables, out):
    nested_fields = {"a": {"b": {"c": {"d": {"e": [{"z": "@", "y": None}]}}}}}
    objects = [
        {
            "id": 1,
            "href": "{}",
            "metadata": {"opphav": {"kjøring": {"nr": "@"}}, "tom": {}},
        },
        {"id": 2, "href": None, **nested_fields},
    ]
    body = make_page_body(objects, None).replace('"@"', "12345678.90")
    data_dir = tables(object_pages=[make_response(1, body)] * 2)
    cells_df = exports.page_objects_export(spark, data_dir, str(out))
    header, records = read_csv_table(out / "objects.csv")
    assert header == ["a.b.c.d.e", "href", "id", "metadata.opphav.kjøring.nr"]
    array_json = '[{"z":12345678.90,"y":null}]'
    assert sorted(records) == [
        ["", "{}", "1", "12345678.90"],
        [array_json, "", "2", ""],
    ]
    second_object = dict(cells_df.filter("pos = 1").select("path", "value").collect())
    assert second_object == {"id": "2", "href": None, "a.b.c.d.e": array_json}


def test_all_types_export_preserves_column_types_in_parquet(spark, tables, out):
    data_dir = tables(
        catalogue_types=[{"type_id": 487, **CATALOGUE_ENTRY}],
        road_objects=[
            make_delivery(
                1, 5, relasjoner=EDGE_OBJECT["relasjoner"], lokasjon={"fylker": [50]}
            )
        ],
    )
    feature_tables.feature_tables_all_types(
        spark, data_dir, str(out), file_format="Parquet"
    )
    row = spark.read.parquet(f"{out}/features/type_id=487").first()
    assert (row["objektId"], row["Barn_603.Stolpe"], row["Fylker"]) == (5, [7, 8], [50])


def test_options_select_column_groups_pages_and_format(spark, one_download, out):
    disabled_groups = dict.fromkeys(
        ["quality", "relations", "road_reference", "geometry"], False
    )
    for _ in range(2):
        feature_tables.feature_table_export(
            spark,
            one_download,
            str(out),
            **disabled_groups,
            keep_terminal=True,
            file_format="TXT",
        )
    header, records = read_csv_table(out / "features_487.txt")
    assert header == [*BASE_COLUMNS, "ET_2.Høyde, m.", "ET_1.Geometri, linje"]
    assert len(records) == 3


def test_download_without_usable_pages_is_reported_as_failed(
    spark, one_download, out, caplog
):
    assert feature_tables.feature_table_export(
        spark, one_download, str(out), type_id=5
    ).isEmpty()
    assert load_report(out / "features_5.csv")["success"] is False
    assert "no usable page" in caplog.text


def test_export_accepts_file_inputs_and_type_mismatch_affects_only_that_field(
    spark, tmp_path, out
):
    mistyped_object = {"id": 2, "geometri": {"lengde": "lang", "wkt": "POINT (1 2)"}}
    (tmp_path / "page.json").write_text(
        make_page_body([mistyped_object, EDGE_OBJECT], "next")
    )
    (tmp_path / "type.json").write_text(json.dumps({"id": 50, **CATALOGUE_ENTRY}))
    input_files = {
        "page_files": f"{tmp_path}/page.json",
        "catalogue_files": f"{tmp_path}/type.json",
    }
    result_df = feature_tables.feature_table_export(
        spark, "", str(out), type_id=50, **input_files
    )
    assert sorted(
        result_df.select("object_id", "et_2", "et_1_noyaktighet", "geometri").collect()
    ) == [
        (2, None, None, "POINT (1 2)"),
        (2**40, "1.5", "5", None),
    ]


def test_feature_table_from_inferred_schema_includes_only_available_columns(
    spark, tmp_path
):
    (tmp_path / "type.json").write_text(
        json.dumps({"id": 487, **CATALOGUE_ENTRY}, indent=2)
    )
    (tmp_path / "object.json").write_text(json.dumps(EDGE_OBJECT))
    labels = collect_type_labels(
        read_catalogue(spark, "", str(tmp_path / "type.json")), 487
    )
    objects_df = spark.read.json(str(tmp_path / "object.json"))
    row = (
        build_feature_table(objects_df, labels, ColumnGroups(quality=False))
        .first()
        .asDict()
    )
    assert list(row)[:3] == ["objektId", "Versjon", "ET_2.Høyde, m."]
    assert (row["ET_2.Høyde, m."], row["Barn_603.Stolpe"]) == ("1.5", [7, 8])
    assert row["Kryssystem"] is False
    assert not {"Kommuner", "Geometri"} & set(row)


@pytest.mark.parametrize(
    "off", [{}, {"quality": False, "road_reference": False, "geometry": False}]
)
def test_all_types_export_matches_per_type_exports(
    spark, unruly_dir, out, configure, off
):
    configure({ROWS_PER_TASK: 10})
    summaries = feature_tables.feature_tables_all_types(
        spark, unruly_dir, str(out), **off
    ).collect()
    objects_df, catalogue_df = read_tables(
        spark, unruly_dir, "road_objects", "catalogue_types"
    )
    current_df = get_full_current_rows(objects_df)
    for summary in summaries:
        labels = collect_type_labels(catalogue_df, summary.type_id)
        type_df = current_df.filter(f"type_id = {summary.type_id}")
        expected_df = build_feature_table(type_df, labels, ColumnGroups(**off))
        write_export(expected_df, f"{out}/alone_{summary.type_id}")
        expected_header, expected = read_csv_table(out / f"alone_{summary.type_id}")
        header, records = read_csv_table(out / f"features/type_id={summary.type_id}")
        assert header == expected_header == summary.header
        assert sorted(records) == sorted(expected) and len(records) == summary.n_rows
    assert len(read_csv_parts(out / "features/type_id=487")) > 1
    assert {row["type_id"] for row in read_parquet_rows(out / "uncatalogued")} == {
        603,
        999,
    }


def test_requested_feature_table_matches_reference_pivot(spark, unruly_dir, out):
    deliveries = read_parquet_rows(Path(unruly_dir, "road_objects.parquet"))
    latest_by_version = {
        (row["id"], (row["metadata"] or {}).get("versjon")): row
        for row in sorted(
            deliveries, key=lambda row: (row["fetched_at"], row["row_id"])
        )
    }

    def get_first_values(row: dict) -> list:
        values = {
            item["id"]: item["verdi"]
            for item in reversed(row["egenskaper"] or [])
            if item
        }
        return [values.get(attribute_id) for attribute_id in (48701, 48703)]

    expected = [
        (*version_key, *get_first_values(row))
        for version_key, row in latest_by_version.items()
        if row["type_id"] == 487 and 50 in ((row["lokasjon"] or {}).get("fylker") or [])
    ]
    request = "fylke=50&alle_versjoner=true&inkluder=metadata,egenskaper"
    features_df = feature_tables.requested_feature_table(
        spark, unruly_dir, str(out), request=request
    )
    actual_df = features_df.select(
        "object_id", "versjon", "et_48701_slag_grovt", "et_48703_ant_deler"
    )
    assert_same_rows(actual_df.collect(), expected)
    header, records = read_csv_table(out / "features_487.csv")
    assert (len(header), len(records)) == (7 + 5 + 9, len(expected))


def test_all_types_export_resumes_after_failure(spark, unruly_dir, out, monkeypatch):
    original_rename = OwnFolder.rename

    def failing_rename(temp_dir, source, target):
        if target.endswith("features/type_id=487"):
            raise ConnectionError
        original_rename(temp_dir, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(OwnFolder, "rename", failing_rename)
        feature_tables.feature_tables_all_types(spark, unruly_dir, str(out))
    committed_mtimes = {
        part: part.stat().st_mtime_ns for part in out.glob("features/*/part-*.csv")
    }
    assert {part.parent.name for part in committed_mtimes} == {
        "type_id=210",
        "type_id=220",
    }

    for summary in feature_tables.feature_tables_all_types(
        spark, unruly_dir, str(out)
    ).collect():
        assert (
            len(read_csv_table(out / f"features/type_id={summary.type_id}")[1])
            == summary.n_rows
        )
    assert committed_mtimes == {
        part: part.stat().st_mtime_ns for part in committed_mtimes
    }


def test_network_export_has_dotted_headers_and_applies_request_filters(
    spark, tables, out
):
    segments = [
        segment(1, fylke=50),
        segment(2, nummer=None, fylke=34),
        segment(3, fylke=11),
    ]
    segments += [segment(4, nummer=99999, fylke=50), segment(5, fase=None, fylke=50)]
    data_dir = tables(
        segment_pages=[make_response(1, make_page_body(segments, "page/2"))]
    )
    exports.road_network_export(
        spark, data_dir, str(out), fylke="50,34", vegsystemreferanse="E"
    )
    header, records = read_csv_table(out / "road_network.csv")
    assert (len(header), header[-2]) == (19, "vegsystemreferanse.vegsystem.nummer")
    assert sorted(record[0] for record in records) == ["1", "2"]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (exports.flat_objects_export, "objects"),
        (exports.local_roads_export, "road_network"),
        (exports.road_network_snapshot_export, "road_network"),
    ],
)
def test_exported_file_matches_returned_rows(spark, unruly_dir, out, job, name):
    returned_rows = job(spark, unruly_dir, str(out)).collect()
    header, records = read_csv_table(out / f"{name}.csv")
    assert "geometri.wkt" in header and {len(record) for record in records} == {
        len(header)
    }
    assert sorted(int(record[0]) for record in records) == sorted(
        row[0] for row in returned_rows
    )


def test_flatten_handles_deep_nesting_and_special_characters(spark):
    nested_expr = (
        "named_struct('a.b', struct(struct(1 AS `å ``x`) AS c), 'l', array(struct(2)))"
    )
    flat_df = flatten(spark.sql(f"SELECT {nested_expr} AS top"))
    assert (flat_df.columns, flat_df.first()) == (
        ["top.a.b.c.å `x", "top.l"],
        (1, [(2,)]),
    )


@pytest.mark.parametrize("file_format", ["csv", "txt", "json", "parquet"])
def test_arbitrary_text_round_trips_through_export(spark, out, file_format):
    rng = random.Random(4)
    tokens = [
        ";",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "å",
        "😀",
        "null",
        "\ufeff",
    ]
    tokens += ["\0", "\x1a", "\x85", "\u2028"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)]
    rows = [
        (n, text, [text, None], text)
        for n, text in enumerate([*texts, "x" * 50_000, None])
    ]
    df = spark.createDataFrame(
        rows, "n long, `a.b` string, list array<string>, last string"
    )
    write_export(df, str(out), file_format)
    assert (
        sorted(read_export(spark, str(out), df.schema, file_format).collect()) == rows
    )
    if file_format == "csv":
        cells = {int(record[0]): record[1] or None for record in read_csv_table(out)[1]}
        assert cells == {row[0]: row[1] for row in rows}


def test_unknown_format_falls_back_to_csv_with_warning(caplog):
    with caplog.at_level(logging.WARNING):
        assert (resolve_format("Parquet"), resolve_format("dbf")) == ("parquet", "csv")
    assert len(caplog.records) == 1 and "'dbf'" in caplog.text
