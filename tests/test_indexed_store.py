"""Tests that indexed store queries match the source table while skipping most files."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kerbline.commits import StagedOutput
from kerbline.operators.requests import parse_request, select_objects
from kerbline.plans.stores import indexed_store_publish
from kerbline.sinks.indexed_store import open_store, publish_store
from kerbline.sources.tables import read_table
from tests.builders import make_delivery

REQUESTS = [
    (None, ""),
    (487, ""),
    (None, "fylke=50,34&alle_versjoner=true"),
    (487, "kommune=5071,3471&inkluder=geometri"),
    (None, "vegsystemreferanse=EV6,R3,FA,K"),
    (None, "tidspunkt=2015-01-01&vegsystemreferanse=E"),
    (123456, "fylke=50"),
]


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: row.row_id)


def test_queries_on_dirty_data_match_source_table(spark, unruly_dir, out):
    objects_df = read_table(spark, unruly_dir, "road_objects")
    store = publish_store(objects_df, str(out), rows_per_file=20)
    for type_id, request in REQUESTS:
        parameters = parse_request(request)
        expected = collect_sorted(select_objects(objects_df, type_id, **parameters))
        assert collect_sorted(store.select(type_id, **parameters)) == expected


def test_county_filter_skips_most_files(spark, data_root, out):
    objects_df = read_table(spark, str(data_root / "sf0.01"), "road_objects")
    store = publish_store(objects_df, str(out), rows_per_file=100)
    result_df = store.select(fylke="50")
    assert (
        collect_sorted(result_df)
        == collect_sorted(select_objects(objects_df, fylke="50"))
        != []
    )

    index_entries = [
        entry for entry in store.index().collect() if "50" in entry.counties.split(",")
    ]
    candidate_files = {file for entry in index_entries for file in entry.files}
    scanned_files = {"/".join(Path(file).parts[-2:]) for file in result_df.inputFiles()}
    assert (
        scanned_files <= candidate_files
        and len(scanned_files) < len(list(out.rglob("rows/*/*.parquet"))) / 2
    )


def test_readers_see_previous_generation_until_commit(spark, tables, out, monkeypatch):
    road = {"vegsystem": {"vegkategori": "E", "nummer": 6}}
    location = {
        "fylker": [50, None, 3, 50],
        "kommuner": [7, 5],
        "vegsystemreferanser": [road, None],
    }
    period = {"startdato": "2001-01-01", "sluttdato": "2002-01-01"}
    data_dir = tables(
        road_objects=[make_delivery(1, 1, lokasjon=location, metadata=period)]
    )
    index_entry = (487, "3,50", 1, 1, [5, 7], ["E//6"], "2001-01-01", "2002-01-01")
    assert indexed_store_publish(spark, data_dir, str(out)).collect() == [index_entry]
    previous_store = open_store(spark, str(out))

    def fail_commit(*_):
        raise ConnectionError

    tables(road_objects=[make_delivery(2, 1, versjon=2, type_id=50)])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(StagedOutput, "commit", fail_commit)
        indexed_store_publish(spark, data_dir, str(out))
    assert open_store(spark, str(out)) == previous_store

    for _ in range(2):
        index = sorted(indexed_store_publish(spark, data_dir, str(out)).collect())
        assert index == [
            (50, "", 1, 1, [], [], None, None),
            (*index_entry[:3], 0, *index_entry[4:]),
        ]
    assert len(list(out.glob("generation-*"))) == 2
    latest_store = open_store(spark, str(out))
    result_dfs = (
        previous_store.select(),
        latest_store.select(),
        latest_store.select(487),
    )
    assert [df.select("row_id").collect() for df in result_dfs] == [
        [(1,)],
        [(2,)],
        [(1,)],
    ]


def test_full_rows_are_shuffled_and_sorted_once(
    spark, unruly_dir, configure, capsys, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    indexed_store_publish(spark, unruly_dir)
    plan_nodes = re.findall(
        r"\) (Exchange|Sort)\nInput .*egenskaper", capsys.readouterr().out
    )
    assert plan_nodes == ["Exchange", "Sort"]


def test_version_flags_handle_nulls_duplicates_and_relocated_versions(
    spark, tables, out
):
    county_50 = {"fylker": [50], "kommuner": [None, 7]}
    county_3 = {"fylker": [3], "kommuner": []}
    rows = [
        make_delivery(1, 1, lokasjon=county_3),
        make_delivery(2, 1, lokasjon=county_50),
        make_delivery(3, 1, versjon=2, type_id=50, lokasjon=county_3),
        make_delivery(4, 1, versjon=None),
        *[make_delivery(5, 2, lokasjon=county_50)] * 2,
        make_delivery(6, None, type_id=None),
        make_delivery(7, 3) | {"row_id": None},
    ]
    store = publish_store(
        read_table(spark, tables(road_objects=rows), "road_objects"), str(out), 2
    )
    written_df = spark.read.parquet(f"{store.folder}/rows")
    assert sorted(
        written_df.select("row_id", "is_current", "is_latest_of_type").collect()
    ) == [
        (2, False, True),
        (3, True, True),
        (4, False, False),
        (5, True, True),
        (5, True, True),
        (6, True, True),
    ]


def test_empty_table_produces_empty_index(spark, tables):
    assert indexed_store_publish(spark, tables()).collect() == []
