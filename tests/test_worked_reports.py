"""Tests for object, location and road reports on small datasets with hand-computed results."""

import json

import pytest

from kerbline.jobs import JOBS
from tests.builders import (
    timestamp_at,
    make_changeset,
    make_delivery,
    make_entry,
    read_json_lines,
    segment,
)
from tests.comparison import assert_same_rows

ENDED = {"sluttdato": "2020-01-01"}


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a job on the given tables and collects its output rows."""
    return lambda job_name, **table_rows: JOBS[job_name](
        spark, tables(**table_rows)
    ).collect()


def delivery_with_geometry(object_id: int, wkt: str | None, **fields) -> dict:
    geometry = {"wkt": wkt, "lengde": fields.pop("lengde", None)}
    return make_delivery(object_id, object_id, geometri=geometry, **fields)


def delivery_with_location(object_id: int, *short_forms: str, **fields) -> dict:
    location = {
        "stedfestinger": [{"kortform": short_form} for short_form in short_forms]
    }
    return make_delivery(object_id, object_id, lokasjon=location, **fields)


def delivery_with_relations(object_id: int, kind: str, *related_ids: int) -> dict:
    return make_delivery(
        object_id,
        object_id,
        type_id=object_id,
        relasjoner={kind: [{"vegobjekter": related_ids}]},
    )


def segment_with_range(segment_id: int, start: float, end: float, **fields) -> dict:
    return segment(segment_id, startposisjon=start, sluttposisjon=end, **fields)


def test_current_row_is_latest_delivery_of_highest_version(run):
    geometry = {"wkt": "POINT (1", "lengde": 2.5, "srid": 5973, "egengeometri": True}
    metadata = {"type": {"id": 9, "navn": "Kum"}, "startdato": "i fjor", **ENDED}
    objects = [
        make_delivery(1, 7, versjon=2),
        make_delivery(2, 7, versjon=2, type_id=9, metadata=metadata, geometri=geometry),
        make_delivery(3, 7, versjon=1),
        make_delivery(4, 7, versjon=None),
        make_delivery(5, 8, versjon=None),
    ]
    assert_same_rows(
        run("current_objects", road_objects=objects),
        [
            (7, 2, 9, 2, "i fjor", "2020-01-01", 4, 2),
            (8, 5, 487, None, None, None, 1, 0),
        ],
    )
    populated_row = (
        7,
        9,
        "Kum",
        2,
        "i fjor",
        "2020-01-01",
        None,
        "POINT (1",
        2.5,
        None,
        5973,
        True,
    )
    assert_same_rows(run("geometry_feature_table"), [populated_row, (8, *[None] * 11)])


def test_edge_case_values_round_trip_in_every_format(run):
    def make_delivery_with_note(row_id, text, municipalities, **fields):
        notes = [{"navn": "merknad", "verdi": "no"}, {"navn": "Merknad", "verdi": text}]
        location = {"kommuner": municipalities}
        return make_delivery(row_id, 1, egenskaper=notes, lokasjon=location, **fields)

    text = ' a;"b"\\\r\nå '
    geometry = {"lengde": 0.1, "egengeometri": False}
    objects = [
        make_delivery_with_note(1, text, [5, None], geometri=geometry),
        make_delivery_with_note(2, "", []),
        make_delivery_with_note(3, None, None),
    ]
    rows = [
        (1, text, [5, None], 0.1, False),
        (2, None, [], None, None),
        (3, *[None] * 4),
    ]
    formats = [("CSV", "csv"), ("Txt", "txt"), ("dbf", "csv")]
    expected = [fmt + row for fmt in formats for row in rows]
    assert_same_rows(run("export_round_trip", road_objects=objects), expected)


def test_submission_outcome_uses_latest_response_per_stage(run):
    links = json.dumps([{"rel": "self", "src": "s"}, {"rel": "start", "src": "go"}])
    responses = [
        ("a", "validate", 503, None),
        ("a", "validate", 200, json.dumps({"fremdrift": "UTFØRT"})),
        ("a", "register", 201, links),
        ("a", "start", 202, None),
        ("b", "validate", 200, '{"fremdrift": "AVVIST", "avvistårsak": "Låst"}'),
        ("b", "register", 201, "[]"),
        ("b", "start", 202, None),
        ("c", "validate", 200, "<html>"),
        ("nobody", "start", 202, None),
    ]
    fields = ("request_id", "stage", "status", "body")
    actual = run(
        "submission_outcomes",
        submissions=[
            {
                "request_id": request_id,
                "environment": environment,
                "dryrun": request_id == "a",
            }
            for request_id, environment in (("a", "utv"), ("b", "TEST"), ("c", None))
        ],
        submit_responses=[
            {
                "response_id": n,
                "received_at": timestamp_at(n),
                **dict(zip(fields, response)),
            }
            for n, response in enumerate(responses)
        ],
    )
    expected = [
        ("a", "utv", "JA", True, None, True, "go", True),
        ("b", "prod", "NEI", False, "Låst", True, None, False),
        ("c", "prod", "NEI", False, "Ingen avvist årsak", False, None, False),
    ]
    assert_same_rows(actual, expected)


def test_lines_are_measured_in_2d(run):
    wkts = [
        " linestring(0 0 9,3 4 1, 3 4 1 , 3 -4 0)",
        "LINESTRING (0 0, 1 1 1)",
        "POINT (1 1)",
    ]
    lines = [{"geom_id": n, "wkt": wkt} for n, wkt in enumerate(wkts)] * 2
    valid_row = (0, True, True, 4, 13.0, 5.0, 0.0, -4.0, 3.0, 4.0)
    invalid_rows = [(n, False, *[None] * 8) for n in (1, 2)]
    assert_same_rows(
        run("line_measures", survey_lines=lines), [valid_row, *invalid_rows]
    )


def test_object_point_falls_back_to_location_geometry(run):
    location = {"geometri": {"wkt": "POINT Z (7 8 9)"}}
    objects = [
        delivery_with_geometry(1, "LINESTRING (0 0, 6 0, 6 2)", lokasjon=location),
        delivery_with_geometry(2, "POLYGON ((0 0, 1 0, 1 1, 0 0))", lokasjon=location),
        delivery_with_geometry(3, "LINESTRING (5 5, 5 5)"),
        delivery_with_geometry(4, "LINESTRING (5 5)"),
    ]
    points = [("geometri", 3.75, 0.25), ("lokasjon", 7.0, 8.0), ("geometri", 5.0, 5.0)]
    expected = [
        (n, 487, *point) for n, point in enumerate([*points, ("none", None, None)], 1)
    ]
    assert_same_rows(run("object_points", road_objects=objects), expected)


def test_stated_length_is_wrong_only_when_both_tolerances_are_exceeded(run):
    cases = [(100, 100.9), (100, 101.1), (1, 1.04), (1, 0.94), (1, None)]
    objects = [
        delivery_with_geometry(
            n, f"LINESTRING (0 0 0, {true_length} 0 50)", lengde=stated_length
        )
        for n, (true_length, stated_length) in enumerate(cases)
    ]
    faults = [
        (1, "wrong", 101.1, 100.0),
        (3, "wrong", 0.94, 1.0),
        (4, "missing", None, 1.0),
    ]
    actual = run(
        "stated_length_faults",
        road_objects=[*objects, delivery_with_geometry(9, "POINT (0 0)")],
    )
    assert_same_rows(actual, [(n, 487, *fault) for n, *fault in faults])


def test_frequent_values_count_first_attribute_occurrence_per_delivery(run):
    values = ["a"] * 57 + [""] * 5 + ["rare"] * 2 + [None] * 9
    ignored_attributes = [
        {"id": 1, "verdi": "second"},
        {"id": 100_000, "verdi": "hidden"},
    ]
    objects = [
        make_delivery(n, 1, egenskaper=[{"id": 1, "verdi": value}, *ignored_attributes])
        for n, value in enumerate(values)
    ]
    actual = run("approx_frequent_values", road_objects=objects)
    assert_same_rows(actual, [(1, "a", 57, 64), (1, "", 5, 64)])


def test_connected_components_and_distance_to_main_road(run):
    side_road = {"vegsystem": {"vegkategori": "K", "fase": "V"}}
    edges = [
        (2, 3, 9.0),
        (2, 4, 2.0),
        (4, 3, 3.0),
        (7, 8, 1.0),
        (None, 8, None),
        (None, 9, 4.0),
    ]
    segments = [segment(1, startnode=1, sluttnode=2, lengde=50.0)] * 2 + [
        segment(
            n, startnode=src, sluttnode=dst, lengde=length, vegsystemreferanse=side_road
        )
        for n, (src, dst, length) in enumerate(edges, 2)
    ]
    segments.append(segment(8, fase="A", startnode=3, sluttnode=7, lengde=1.0))
    components = [(1, 4, 64.0)] * 4 + [(5, 2, 1.0)] * 2 + [(7, 1, 4.0)]
    actual = run("network_components", road_segments=segments)
    assert_same_rows(
        actual, [(n, *component) for n, component in enumerate(components, 1)]
    )
    distances = {1: 0.0, 2: 0.0, 3: 5.0, 4: 2.0, 7: None, 8: None}
    assert_same_rows(run("distance_to_main_road"), distances.items())


def test_object_roots_returns_nearest_root_and_null_for_cycles(run):
    parents = {1: [], 2: [2, 99], 3: [1], 4: [3, 2], 5: [2, 1], 6: [7], 7: [6]}
    objects = [
        delivery_with_relations(n, "foreldre", *ids) for n, ids in parents.items()
    ]
    roots = {
        1: (1, 0),
        2: (2, 0),
        3: (1, 1),
        4: (2, 1),
        5: (1, 1),
        6: [None] * 2,
        7: [None] * 2,
    }
    expected = [(n, root, root, depth) for n, (root, depth) in roots.items()]
    assert_same_rows(run("object_roots", road_objects=objects), expected)


def test_cascade_visits_each_descendant_once(run):
    children = {1: [2, 99], 2: [3, 1], 3: [], 4: [1]}
    actual = run(
        "cascade_reach",
        road_objects=[
            delivery_with_relations(n, "barn", *ids) for n, ids in children.items()
        ],
        change_sets=[make_changeset(1, "Lukk"), make_changeset(2, "Oppdater")],
        change_entries=[
            make_entry(1, 1, 1, kaskade=True),
            make_entry(2, 1, 4),
            make_entry(3, 2, 4, kaskade=True),
        ],
    )
    assert_same_rows(actual, [(1, 1, 1, 0), (1, 2, 2, 1), (1, 3, 3, 2)])


def test_finds_duplicates_within_one_metre_and_clusters_hotspots_transitively(run):
    coordinates = ["0 0", "0 1 40", "15 21", "15 46.5", "15 46.5"]
    objects = [
        delivery_with_geometry(n, f"POINT ({coord})", type_id=50)
        for n, coord in enumerate(coordinates, 1)
    ]
    actual = run(
        "nearby_duplicate_objects",
        road_objects=[*objects, delivery_with_geometry(9, "POINT (0 0)")],
    )
    assert_same_rows(actual, [(1, 2, 50, 1.0), (4, 5, 50, 0.0)])
    clusters = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, None, 2), (5, None, 2)]
    assert_same_rows(run("damage_hotspots"), clusters)


def test_nearest_segment_considers_points_between_vertices(run):
    vertices_by_id = {3: "-100 4, 100 4", 2: "-100 -4, 100 -4", 1: "0 5, 0 9"}
    segments = [
        segment(n, geometri={"wkt": f"LINESTRING ({v})"})
        for n, v in vertices_by_id.items()
    ]
    start_points = ["0 0", "130 44", "0 60"]
    lines = [
        {"geom_id": n, "wkt": f"LINESTRING ({start}, 0 5)"}
        for n, start in enumerate(start_points)
    ]
    actual = run("nearest_segment", road_segments=segments, survey_lines=lines)
    assert_same_rows(actual, [(0, 2, 4.0), (1, 3, 50.0), (2, None, None)])


def test_repairs_and_resubmissions_use_custom_id_key(spark, tables, out):
    removal = {"kaskadefjerning": "NEI", "typeId": 2, "nummer": 5, "versjon": 1}
    submission = {"request_id": "a", "submitted_at": timestamp_at(0), "dryrun": False}
    data_dir = tables(
        road_objects=[
            make_delivery(1, 1, metadata=ENDED),
            delivery_with_relations(2, "foreldre", 1),
        ],
        submissions=[
            submission | {"document": json.dumps({"fjern": {"vegobjekter": [removal]}})}
        ],
    )
    for job_name, operation, object_id in (
        ("orphan_close_changesets", "lukk", 2),
        ("resubmission_changesets", "fjern", 5),
    ):
        JOBS[job_name](spark, data_dir, f"{out}/{job_name}", id_key="nummer")
        (document,) = read_json_lines(out / job_name / "documents.json")
        assert [edit["nummer"] for edit in document[operation]["vegobjekter"]] == [
            object_id
        ]
