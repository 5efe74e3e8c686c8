"""Test request parameters, both passed directly and loaded from a table."""

import pytest

from kerbline.operators.requests import parse_request, segment_condition, select_objects
from kerbline.plans import requests
from kerbline.sources.tables import read_tables
from tests.builders import make_delivery, read_json_lines, read_parquet_rows
from tests.unruly_registry import REQUESTS


@pytest.mark.parametrize(
    "parameters",
    [
        {"fylke": "50) OR (true"},
        {"kommune": ""},
        {"tidspunkt": "2015-02-30"},
        {"vegsystemreferanse": "ev6"},
        {"alle_versjoner": "true"},
    ],
)
def test_invalid_segment_parameters_are_rejected(parameters):
    with pytest.raises(ValueError):
        segment_condition(**parameters)


def test_direct_and_saved_requests_are_equivalent(spark, unruly_dir):
    objects_df, requests_df = read_tables(
        spark, unruly_dir, "road_objects", "extract_requests"
    )
    results_df = requests.saved_extracts(spark, unruly_dir).join(
        requests_df, "extract_id"
    )
    for row in results_df.filter(f"extract_id < {len(REQUESTS)}").collect():
        try:
            selected_df = select_objects(
                objects_df, row.type_id, **parse_request(row.query_string)
            )
        except ValueError:
            assert not row.valid, row
        else:
            assert selected_df.count() == row.n_rows, row


def test_each_extract_is_written_to_own_directory_with_requested_sections(
    spark, tables, out
):
    sections = {"lokasjon": {"fylker": [50]}, "geometri": {"srid": 5973}}
    queries = [
        "inkluder=lokasjon&alle_versjoner=true",
        "fylke=50",
        "fylke=femti",
        "fylke=3",
    ]
    data_dir = tables(
        road_objects=[
            make_delivery(1, 7, 1, **sections),
            make_delivery(2, 7, 2, **sections),
        ],
        extract_requests=[
            {"extract_id": n, "type_id": 487, "query_string": query}
            for n, query in enumerate(queries)
        ],
    )
    requests.saved_extracts(spark, data_dir, str(out))
    history = read_json_lines(out / "extracts/extract_id=0")
    assert [set(row) for row in history] == [
        {"id", "versjon", "type_id", "lokasjon"}
    ] * 2
    assert read_json_lines(out / "extracts/extract_id=1") == [
        {"id": 7, "versjon": 2, "type_id": 487, "metadata": {"versjon": 2}, **sections}
    ]
    assert list((out / "extracts/extract_id=3").iterdir()) == []
    assert not (out / "extracts/extract_id=2").exists()
    assert [row["problem"] for row in read_parquet_rows(out / "invalid_requests")] == [
        "malformed fylke"
    ]


def test_version_redelivered_with_new_type_is_excluded_from_original_type(
    spark, tables
):
    data_dir = tables(
        road_objects=[
            make_delivery(1, 7, 1),
            make_delivery(2, 7, 2),
            make_delivery(3, 7, 2, 601),
        ]
    )
    for type_id, row_id in ((487, 1), (601, 3), (None, 3)):
        result_df = requests.requested_objects(
            spark, data_dir, request="", type_id=type_id
        )
        assert [row.row_id for row in result_df.collect()] == [row_id]


def test_unknown_section_is_logged_and_versions_remain_distinct(spark, tables, caplog):
    data_dir = tables(road_objects=[make_delivery(1, 7, 1), make_delivery(2, 7, 2)])
    request = "inkluder=egenskapr&alle_versjoner=true"
    result_df = requests.requested_objects(spark, data_dir, request=request)
    assert "egenskapr" in caplog.text and "egenskaper" not in result_df.columns
    assert sorted(row.metadata_versjon for row in result_df.collect()) == [1, 2]
