"""Tests on small registry datasets with hand-computed expected results."""

import json
from datetime import date

from kerbline.plans import (
    attributes,
    changesets,
    downloads,
    exports,
    geometry,
    history,
    network,
    relations,
    repairs,
    requests,
    submissions,
)
from tests.builders import (
    timestamp_at,
    make_changeset,
    read_csv_table,
    make_delivery,
    make_entry,
    read_json_lines,
    make_page_body,
    make_response,
    segment,
)
from tests.comparison import assert_same_rows

EDGE_TYPE = {
    "type_id": 487,
    "navn": "Kant",
    "egenskapstyper": [
        {"id": 1, "navn": "Antall", "datatype": "Heltall", "obligatorisk": True},
        {"id": 100000, "navn": "Skjult"},
        {"id": 2, "navn": "Geometri, linje", "tillatte_verdier": ["a"]},
    ],
    "relasjonstyper": {
        "foreldre": [{"innhold": {"type": {"id": 601, "navn": "Felt"}}}]
    },
}


def assert_result_rows(result_df, *expected_rows):
    assert_same_rows(result_df.collect(), expected_rows)


def values(*pairs):
    return [{"id": attribute_id, "verdi": value} for attribute_id, value in pairs]


def period(start, end=None):
    return {"startdato": start, "sluttdato": end}


def make_relations(**id_groups_by_kind):
    return {
        kind: [{"type": {"id": 601}, "vegobjekter": ids} for ids in id_groups]
        for kind, id_groups in id_groups_by_kind.items()
    }


def road(category, phase, number, short_form=None):
    road_system = {"vegkategori": category, "fase": phase, "nummer": number}
    return {"vegsystem": road_system, "kortform": short_form}


def test_attribute_labels_values_completeness_and_violations(spark, tables):
    data_dir = tables(
        catalogue_types=[EDGE_TYPE],
        road_objects=[
            make_delivery(
                1, 7, 2, egenskaper=[None, *values((1, None), (1, "5"), (3, "x"))]
            ),
            make_delivery(2, 7, 1, egenskaper=values((1, "old"))),
            make_delivery(3, 8, egenskaper=values((1, " 4"), (2, ""))),
            make_delivery(4, 9, type_id=999, egenskaper=values((1, "1"))),
        ],
    )
    assert_result_rows(
        attributes.catalogue_labels(spark, data_dir),
        (487, "attribute", 0, 1, "1.Antall", "ET_1.Antall"),
        (487, "attribute", 1, 2, "2.Geometri, linje", "ET_2.Geometri, linje"),
        (487, "parent", 0, 601, "601.Felt", "Forelder_601.Felt"),
    )
    assert_result_rows(
        attributes.attribute_values(spark, data_dir),
        (7, 1, 487, "1.Antall", None, True),
        (7, 2, 487, "2.Geometri, linje", None, False),
        (8, 1, 487, "1.Antall", " 4", True),
        (8, 2, 487, "2.Geometri, linje", "", True),
    )
    completeness_df = attributes.attribute_completeness(spark, data_dir)
    assert_result_rows(completeness_df, (487, 1, 2, 1, 1, 0.5), (487, 2, 2, 0, 0, 0.0))
    assert_result_rows(
        attributes.attribute_violations(spark, data_dir),
        (7, 1, "repeated", None),
        (7, 1, "required", None),
        (7, 3, "unlisted", "x"),
        (8, 1, "wrong_type", " 4"),
        (8, 2, "not_allowed", ""),
    )


def test_geometry_quality_columns_and_accuracy_report(spark, tables):
    def make_measurement(accuracy, capture_date):
        return {
            "id": 2,
            "kvalitet": {"nøyaktighet": accuracy},
            "datafangstdato": capture_date,
        }

    data_dir = tables(
        catalogue_types=[EDGE_TYPE],
        road_objects=[
            make_delivery(1, 1, egenskaper=[make_measurement("10", "2020-02-30")]),
            make_delivery(2, 2, egenskaper=[make_measurement("15", "2021-01-01")]),
            make_delivery(
                3,
                3,
                egenskaper=[
                    {"id": 2, "høydereferanse": "topp"},
                    make_measurement("99", None),
                ],
            ),
            make_delivery(4, 4),
        ],
    )
    quality_df = attributes.geometry_quality_columns(spark, data_dir)
    assert_result_rows(
        quality_df.select(
            "row_id", "attribute_id", "noyaktighet", "datafangstdato", "hoydereferanse"
        ),
        (1, 2, "10", "2020-02-30", None),
        (2, 2, "15", "2021-01-01", None),
        (3, 2, None, None, "topp"),
        (4, 2, None, None, None),
    )
    report_df = attributes.geometry_accuracy_report(spark, data_dir)
    assert_result_rows(report_df, (487, None, 3, 2, 12.5, 15, date(2021, 1, 1)))


def test_relation_lists_parent_attributes_and_faults(spark, tables):
    parent_fields = {
        "egenskaper": values((60101, "good")),
        "relasjoner": make_relations(barn=[[1], [2, 6, 5]]),
    }
    data_dir = tables(
        catalogue_types=[EDGE_TYPE],
        road_objects=[
            make_delivery(
                1, 1, relasjoner=make_relations(foreldre=[[5, 5, None, 4], [2]])
            ),
            make_delivery(2, 2, egenskaper=values((48701, "stone"))),
            make_delivery(5, 5, type_id=601, **parent_fields),
        ],
    )
    assert_result_rows(
        attributes.relation_lists(spark, data_dir),
        (1, "parent", 601, 1, "Forelder_601.Felt", [5, 5, None, 4]),
        (2, "parent", 601, 2, "Forelder_601.Felt", None),
    )
    assert_result_rows(
        attributes.objects_with_parent_attributes(spark, data_dir),
        (1, 5, None, True, "good", None),
        (1, 4, None, False, None, None),
        (2, None, "stone", False, None, None),
    )
    assert_result_rows(
        relations.relation_faults(spark, data_dir),
        (4, 1, "missing_parent"),
        (2, 1, "child_only"),
        (5, 2, "parent_only"),
        (5, 6, "missing_child"),
        (5, 5, "self"),
    )


def test_road_reference_columns_and_location_filters(spark, tables):
    road_refs = [
        road("R", "V", 60, "b"),
        None,
        road("E", "A", 6, "a"),
        {"strekning": "{}"},
    ]
    location = {
        "vegsystemreferanser": road_refs,
        "fylker": [None, 50],
        "kommuner": [5072],
    }
    data_dir = tables(
        road_objects=[
            make_delivery(1, 1, lokasjon=location),
            make_delivery(
                2, 2, 1, lokasjon={"fylker": [34], "vegsystemreferanser": []}
            ),
            make_delivery(3, 2, 2),
        ]
    )
    references_df = attributes.road_reference_columns(spark, data_dir)
    assert_result_rows(
        references_df.select(
            "row_id", "vegnumre", "vegsystemreferanser", "strekning", "sideanlegg"
        ),
        (1, [6, 60, None], ["b", "a", None], True, False),
        (2, [], [], False, False),
        (3, None, None, False, False),
    )
    assert_result_rows(
        requests.objects_on_roads(spark, data_dir), ("E,R,F", 1, 487, ["b", "a"])
    )
    assert_result_rows(
        requests.objects_in_area(spark, data_dir),
        ("fylke=50,34", 1, 487, 1, [None, 50], [5072]),
        ("fylke=50&kommune=5072,3471", 1, 487, 1, [None, 50], [5072]),
    )


def test_version_history_faults_changes_and_snapshots(spark, tables):
    v1_fields = {"egenskaper": values((1, "a"), (2, "b")), "lokasjon": {"lengde": 5.0}}
    v3_fields = {"egenskaper": values((3, "c"), (1, ""), (100000, "hidden"))}
    data_dir = tables(
        road_objects=[
            make_delivery(1, 7, 1, metadata=period("1800-01-01")),
            make_delivery(
                2, 7, 1, metadata=period("1960-06-01", "2024-06-01"), **v1_fields
            ),
            make_delivery(3, 7, 3, metadata=period("2023-01-01"), **v3_fields),
            make_delivery(4, 8, 1, metadata=period("2015-01-01", "2016-01-01")),
            make_delivery(5, 8, 2, metadata=period("2017-01-01", "2016-12-31")),
            make_delivery(6, 9, 1, metadata=period("2015-02-30")),
        ]
    )
    assert_result_rows(
        history.version_history_faults(spark, data_dir),
        (7, 3, "skipped_number", 1),
        (7, 3, "overlap", 1),
        (8, 2, "gap", 1),
        (8, 2, "ends_before_start", 1),
        (9, 1, "no_start", None),
    )
    assert_result_rows(
        history.attribute_changes(spark, data_dir),
        (7, 3, 1, 1, "a", "", "changed"),
        (7, 3, 2, 1, "b", None, "removed"),
        (7, 3, 3, 1, None, "c", "added"),
    )
    changes_df = history.changes_between_days(spark, data_dir)
    assert_result_rows(changes_df, (7, 2, 3, "revised"), (8, 4, None, "vanished"))
    assert_result_rows(
        requests.objects_as_of(spark, data_dir),
        (date(2000, 1, 1), 7, 2, 487, 1),
        (date(2015, 1, 1), 7, 2, 487, 1),
        (date(2015, 1, 1), 8, 4, 487, 1),
        (date(2025, 1, 1), 7, 3, 487, 3),
    )
    assert_result_rows(
        history.yearly_object_stock(spark, data_dir, first_year=1900),
        *((year, 487, 1 + (year == 2015), 5.0) for year in range(1961, 2023)),
        *((year, 487, 1, 0.0) for year in (2023, 2024, 2025)),
    )


def test_network_lengths_and_quantities(spark, tables):
    old_segment = segment(
        1, fylke=50, kommune=5001, lengde=1500.0, startdato="2010-01-01"
    )
    areas = [{"navn": name} for name in ("north", "north", "south", None)]
    location = {
        "vegsystemreferanser": [road("E", "V", 6, "a"), road("E", "V", 6, "b")],
        "lengde": 9.0,
    }
    data_dir = tables(
        road_segments=[
            *(old_segment, old_segment),
            segment(2, fylke=50, lengde=500.0, startdato="2024-01-02"),
            segment(3, lengde=70.0, **period("2024-01-01", "2025-01-01")),
            segment(4, nummer=99999, lengde=1.0, startdato="2010-01-01"),
        ],
        road_objects=[
            make_delivery(1, 1, lokasjon={**location, "kontraktsområder": areas}),
            make_delivery(
                2, 2, lokasjon=location, geometri={"lengde": 4.0, "areal": 2.0}
            ),
            make_delivery(3, 3, lokasjon=location, metadata=period(None, "2020-01-01")),
        ],
    )
    yearly_df = network.yearly_network_length(spark, data_dir, first_year=2024)
    assert_result_rows(yearly_df, (2024, "E", 2, 1570.0, 1), (2025, "E", 2, 2000.0, 1))
    assert_result_rows(
        network.road_length_rollup(spark, data_dir),
        (3, "E", 50, 5001, 1, 1, 1500.0),
        (3, "E", 50, None, 1, 1, 500.0),
        (2, "E", 50, None, 2, 1, 2000.0),
        (1, "E", None, None, 2, 1, 2000.0),
        (0, None, None, None, 2, 1, 2000.0),
    )
    assert_result_rows(
        network.object_density_per_road(spark, data_dir), ("E", 6, 487, 2, 2.0, 1.0)
    )
    assert_result_rows(
        network.contract_area_quantities(spark, data_dir),
        ("north", 487, 1, 1, 9.0, 0.0),
        ("south", 487, 1, 1, 9.0, 0.0),
        (None, 487, 1, 0, 4.0, 2.0),
    )


def test_download_progress_and_field_paths(spark, tables):
    first_page = make_response(
        2,
        make_page_body([{"id": 1, "a": {"b": None, "c": {}}}, {"a": {"b": [1]}}], "x"),
    )
    data_dir = tables(
        object_pages=[
            make_response(1, None, request_url="page/2", status=503),
            *(first_page, first_page),
            make_response(3, make_page_body([{"again": 1}], "x"), request_url="page/2"),
            make_response(4, make_page_body([], "y")),
            make_response(5, make_page_body([{"id": 2}], None)),
        ]
    )
    progress_df = downloads.download_progress(spark, data_dir)
    assert_result_rows(
        progress_df, ("objects", 2, 1, 1, 2, 2), ("objects", 5, 1, 2, 1, 3)
    )
    assert_result_rows(
        downloads.page_field_union(spark, data_dir),
        (487, "id", 2, 2, 3),
        (487, "a.b", 2, 1, 3),
    )


def test_changeset_conflicts(spark, tables):
    data_dir = tables(
        change_sets=[
            make_changeset(1, "Lukk", 9),
            make_changeset(2, "Fjern", 1),
            make_changeset(3, "Lukk", 1),
        ],
        change_entries=[
            *(
                make_entry(n, changeset_id, 7)
                for n, changeset_id in enumerate([1, 2, 2, 3, 99])
            ),
            *(
                make_entry(10, 1, 8),
                make_entry(11, 2, 8, versjon=2),
                make_entry(12, 99, 8),
            ),
        ],
    )
    assert_result_rows(
        changesets.changeset_conflicts(spark, data_dir),
        (7, 1, 3, ["Fjern", "Lukk"], 2, 1),
    )


def test_submitted_edits_audit_and_rejection_report(spark, tables):
    def make_submission(minute, request_id, environment, **overrides):
        edits = {
            "lukk": {
                "vegobjekter": [{"objektId": 7, "versjon": minute}, {"versjon": 1}]
            }
        }
        origin = {
            "request_id": request_id,
            "environment": environment,
            "client": f"tool {request_id}",
        }
        content = {
            "submitted_at": timestamp_at(minute),
            "dryrun": False,
            "document": json.dumps(edits),
        }
        return {**origin, **content, **overrides}

    successes = [
        (request_id, *step, None)
        for request_id in "abcd"
        for step in (("register", 201), ("start", 202))
    ]
    responses = [
        *successes,
        ("a", "validate", 200, '{"fremdrift": "AVVIST"}'),
        ("a", "validate", 200, '{"fremdrift": "UTF\\u00d8RT"}'),
        ("b", "validate", 200, '{"avvistårsak": "LÅST"}'),
        ("c", "validate", 200, "<html>"),
        ("d", "validate", 500, None),
    ]
    fields = ("response_id", "received_at", "request_id", "stage", "status", "body")
    data_dir = tables(
        submissions=[
            *(make_submission(1, "a", None), make_submission(2, "b", "TEST")),
            *(
                make_submission(3, "c", "test"),
                make_submission(4, "d", "prod", dryrun=True),
            ),
        ],
        submit_responses=[
            dict(zip(fields, (n, timestamp_at(n), *row)))
            for n, row in enumerate(responses)
        ],
    )
    assert_result_rows(
        submissions.submitted_edits_audit(spark, data_dir),
        (7, 2, "b", "tool b", "lukk", 2),
    )
    assert_result_rows(
        submissions.rejection_report(spark, data_dir),
        (date(2025, 7, 1), "prod", "LÅST", 1, 1, 0.5),
        (date(2025, 7, 1), "test", "Ingen avvist årsak", 1, 1, 1.0),
    )


def test_converts_unclosed_line_to_points_and_polygon(spark, tables):
    wkt = "LINESTRING Z (0 0 1, 4 0 1, 4 3 7, 0 3 1, 0 1 2)"
    data_dir = tables(survey_lines=[{"geom_id": 1, "wkt": wkt}] * 2)
    assert_result_rows(
        geometry.lines_to_points(spark, data_dir),
        (1, "geographical_center", 28 / 13, 20.5 / 13, None),
        (1, "center_point", 4.0, 2.5, 6.0),
        (1, "start_point", 0.0, 0.0, 1.0),
        (1, "end_point", 0.0, 1.0, 2.0),
    )
    assert_result_rows(
        geometry.lines_to_polygons(spark, data_dir).drop("polygon_wkt"),
        (1, "ok", 6, 12.0),
    )
    rejected_df = geometry.lines_to_polygons(spark, data_dir, ring_threshold=0.5)
    assert_result_rows(rejected_df, (1, "endpoints_too_far", None, None, None))


def test_exports_flattened_pages_partitioned_by_type(spark, tables, out):
    mixed_type_record = {
        "a": {"f": 1.5, "n": None},
        "b": True,
        "l": [1, {}],
        "s": "[1]",
    }
    data_dir = tables(
        object_pages=[
            make_response(1, make_page_body([None, 3, mixed_type_record], "x")),
            make_response(2, make_page_body([{"id": -7}], "x"), type_id=50),
            make_response(3, make_page_body([{"terminal": 1}], None)),
        ]
    )
    assert_result_rows(
        exports.flat_pages_export(spark, data_dir, str(out)),
        (1, 2, "a.f", 487, "float", None, 1.5, None, None),
        (1, 2, "b", 487, "boolean", "true", None, None, None),
        (1, 2, "l", 487, "list", None, None, "[1,{}]", 2),
        (1, 2, "s", 487, "string", "[1]", None, None, None),
        (2, 0, "id", 50, "integer", "-7", None, None, None),
    )
    assert read_csv_table(out / "objects/type_id=50") == (["id"], [["-7"]])
    assert read_csv_table(out / "objects/type_id=487")[0] == [
        "a.f",
        "a.n",
        "b",
        "l",
        "s",
    ]


def test_attribute_repairs(spark, tables, out):
    attribute_types = [
        {
            "id": 1,
            "navn": "Slag",
            "tillatte_verdier": ["Stål", "Stål", "Tre", "TRE", None],
        },
        {"id": 2, "navn": "Høyde", "datatype": "Flyttall"},
        {"id": 3, "navn": "Bygget", "datatype": "Dato"},
    ]
    data_dir = tables(
        catalogue_types=[
            {"type_id": 487, "navn": "Kant", "egenskapstyper": attribute_types}
        ],
        road_objects=[
            make_delivery(
                1, 7, egenskaper=values((3, "29.02.2020"), (1, " STÅL"), (2, "-1,5 "))
            ),
            make_delivery(
                2,
                8,
                egenskaper=values((1, "tre"), (2, None), (2, "1,5"), (3, "30.02.2020")),
            ),
        ],
    )
    assert_result_rows(
        repairs.attribute_repair_updates(spark, data_dir, str(out)),
        (7, 1, 487, 1, "allowed", " STÅL", "Stål"),
        (7, 2, 487, 1, "decimal", "-1,5 ", "-1.5"),
        (7, 3, 487, 1, "date", "29.02.2020", "2020-02-29"),
    )
    (document,) = read_json_lines(out / "documents.json")
    (edit,) = document["delvisOppdater"]["vegobjekter"]
    assert [attr["verdi"] for attr in edit["egenskaper"]] == [
        ["Stål"],
        ["-1.5"],
        ["2020-02-29"],
    ]


def test_resubmission_changesets(spark, tables, out):
    def make_submission(minute, request_id, *object_versions):
        edits = [
            {"objektId": n, "versjon": v, "typeId": 50, "extra": [0.5]}
            for n, v in object_versions
        ]
        content = {
            "dryrun": False,
            "document": json.dumps({"lukk": {"vegobjekter": edits}}),
        }
        return {
            "request_id": request_id,
            "submitted_at": timestamp_at(minute),
            **content,
        }

    responses = [("b", "register", 201), ("b", "start", 202), ("c", "validate", 200)]
    fields = ("response_id", "received_at", "request_id", "stage", "status")
    stalled_submission = make_submission(1, "a", (7, 1), (7, 1), (7, 2), (8, 1), (9, 1))
    data_dir = tables(
        submissions=[
            stalled_submission,
            make_submission(2, "b", (8, 1)),
            make_submission(3, "c", (9, 4)),
        ],
        submit_responses=[
            dict(zip(fields, (n, timestamp_at(n), *row)))
            for n, row in enumerate(responses)
        ],
    )
    assert_result_rows(
        submissions.resubmission_changesets(spark, data_dir, str(out)),
        ("prod", 7, "lukk", 1, "a", 0, 50, "resend"),
        ("prod", 7, "lukk", 2, "a", 2, 50, "resend"),
        ("prod", 9, "lukk", 4, "c", 0, 50, "review"),
    )
    written_edits = [
        document["lukk"]["vegobjekter"]
        for document in read_json_lines(out / "documents.json")
    ]
    base_edit = {"objektId": 7, "typeId": 50, "extra": [0.5]}
    assert sorted(written_edits, key=str) == [
        [base_edit | {"versjon": 1}],
        [base_edit | {"versjon": 2}],
    ]


def test_routable_network_merges_segments_between_junctions_and_in_cycles(
    spark, tables
):
    road_with_loop = {4: (2, 1), 3: (2, 3), 5: (4, 3), 7: (4, 5), 6: (5, 4)}
    cycles = {10: (21, 22), 12: (20, 21), 11: (22, 20), 13: (30, 30)}
    endpoints = {**road_with_loop, **cycles, 14: (1, None)}
    rows = [
        segment(n, startnode=src, sluttnode=dst, lengde=1.0)
        for n, (src, dst) in endpoints.items()
    ]
    assert_result_rows(
        network.routable_network_export(spark, tables(road_segments=rows + rows[:1])),
        (4, 3, 1, True, 1, 4, 3.0),
        (3, 3, 2, False, 1, 4, 3.0),
        (5, 3, 3, True, 1, 4, 3.0),
        (6, 6, 1, True, 4, 4, 2.0),
        (7, 6, 2, True, 4, 4, 2.0),
        (11, 10, 1, True, 20, 20, 3.0),
        (10, 10, 2, True, 20, 20, 3.0),
        (12, 10, 3, True, 20, 20, 3.0),
        (13, 13, 1, False, 30, 30, 1.0),
    )


def test_relocation_snaps_point_to_nearest_road(spark, tables, out):
    def make_point_object(object_id, short_form, wkt):
        location = {"stedfestinger": [{"kortform": short_form}]}
        return make_delivery(
            object_id, object_id, lokasjon=location, geometri={"wkt": wkt}
        )

    road_geometry = {"wkt": "LINESTRING (0 0, 60 0, 60 40)"}
    data_dir = tables(
        road_segments=[
            segment(5, startposisjon=0.5, sluttposisjon=1.0, geometri=road_geometry)
        ]
        * 2,
        road_objects=[
            make_point_object(1, "0.1@1", "POINT (70 20)"),
            make_point_object(2, "0.5@1", "POINT (70 20)"),
            make_point_object(3, None, "POINT (500 0)"),
        ],
    )
    relocations_df = repairs.relocation_updates(spark, data_dir, str(out))
    assert_result_rows(
        relocations_df, (1, 487, 1, 5, 1, 0.9), (3, 487, 1, None, None, None)
    )
    (document,) = read_json_lines(out / "documents.json")
    (edit,) = document["delvisOppdater"]["vegobjekter"]
    assert edit["stedfesting"] == {"punkt": [{"veglenkesekvensid": 1, "posisjon": 0.9}]}
