"""Test dynamic-schema exports: arbitrary headers, wide tables and many tables per job."""

import json
from collections import defaultdict
from pathlib import Path

import pytest

from kerbline.plans.downloads import download_files_export, page_field_union
from kerbline.plans.exports import (
    flat_objects_export,
    flat_pages_export,
    page_objects_export,
)
from kerbline.sinks.formats import write_export
from kerbline.sinks.table_files import TableSet, publish_tables
from kerbline.sources.table_files import explode_non_empty_cells, read_table_files
from kerbline.sources.workbooks import read_workbooks
from tests.builders import (
    read_csv_parts,
    read_csv_table,
    read_json_lines,
    make_page_body,
    read_parquet_rows,
    make_response,
    segment,
)

WIDE_RECORDS = [
    {f"k{n:05d}": f"{row}/{n}" for n in range(row, 20_000, 40)} for row in range(40)
]


@pytest.mark.parametrize("file_format, n_shards", [("csv", 0), ("parquet", 21)])
def test_20000_columns_round_trip_without_loss(
    spark, tables, out, file_format, n_shards
):
    narrow_page = make_response(2, make_page_body([{"id": 1}], "more"), type_id=5)
    data_dir = tables(
        object_pages=[
            make_response(1, make_page_body(WIDE_RECORDS, "more")),
            narrow_page,
        ]
    )
    flat_pages_export(spark, data_dir, str(out), file_format=file_format)
    assert len(list(out.glob("objects/*/shard=*"))) == n_shards

    rows_df = read_table_files(spark, f"{out}/objects", file_format)
    records = defaultdict(dict)
    for key, path, value in explode_non_empty_cells(rows_df).collect():
        records[key][path] = value
    assert sorted(records.values(), key=min) == [{"id": "1"}, *WIDE_RECORDS]

    headers = {
        file.rpartition("/objects/")[2].rpartition("part-")[0]: header
        for file, _, header in rows_df.filter("row_no = 0").collect()
    }
    manifest = read_parquet_rows(out / "columns")
    for column in manifest:
        shard = "" if column["shard"] is None else f"shard={column['shard']}/"
        assert headers[column["folder"] + shard][column["column_no"]] == column["path"]
    assert len(manifest) == 20_001


def test_headers_are_preserved_and_non_object_elements_are_skipped(spark, tables, out):
    elements = [
        {"id": 1, "ID": 2, '"a;b\n': "{}"},
        '{"id":99}',
        None,
        [{"id": 98}],
        "@",
    ]
    duplicate_keys_json = '{"id": 3, "id": 4, "x.y": "12", "x": {"y": 5}, "t": "true", "l": ["{", "1.50", 1.50]}'
    data_dir = tables(
        object_pages=[
            make_response(
                1, make_page_body(elements, "more").replace('"@"', duplicate_keys_json)
            )
        ]
    )
    cells_df = flat_pages_export(spark, data_dir, str(out)).select(
        "pos", "path", "kind", "value"
    )
    assert sorted(cells_df.collect()) == [
        (0, '"a;b\n', "string", "{}"),
        (0, "ID", "integer", "2"),
        (0, "id", "integer", "1"),
        (4, "id", "integer", "3"),
        (4, "l", "list", None),
        (4, "t", "string", "true"),
        (4, "x.y", "string", "12"),
    ]
    assert read_csv_table(out / "objects/type_id=487") == (
        ['"a;b\n', "ID", "id", "l", "t", "x.y"],
        [
            ["{}", "2", "1", "", "", ""],
            ["", "", "3", '["{","1.50",1.50]', "true", "12"],
        ],
    )
    counts = dict(
        page_field_union(spark, data_dir).select("path", "n_present").collect()
    )
    assert counts == {'"a;b\n': 1, "ID": 1, "id": 2, "l": 1, "t": 1, "x.y": 1}


def test_exports_json_lines_and_sharded_workbooks(spark, tables, out):
    objects = [{"a": "1", "c": "å"}, {"b": "2"}]
    data_dir = tables(object_pages=[make_response(1, make_page_body(objects, None))])
    page_objects_export(spark, data_dir, f"{out}/lines", file_format="json")
    assert read_json_lines(out / "lines/objects.json") == objects
    page_objects_export(
        spark, data_dir, f"{out}/sheets", file_format="xlsx", max_columns=2
    )
    sheet_rows = read_workbooks(spark, f"{out}/sheets/objects.xlsx").collect()
    cells = {(row.cells[0], row.header[1], row.cells[1]) for row in sheet_rows}
    assert cells == {
        ("1:0", "a", "1"),
        ("1:1", "a", None),
        ("1:1", "b", "2"),
        ("1:0", "c", "å"),
    }


@pytest.mark.parametrize("header", [["a;b", "c"], ["ID", "id"]])
def test_write_export_accepts_arbitrary_column_names(spark, out, header):
    write_export(spark.range(2).selectExpr("id", "array(id)").toDF(*header), str(out))
    assert read_csv_table(out) == (header, [["0", "[0]"], ["1", "[1]"]])


def test_export_supports_single_file_output(spark, tables, out):
    for row_id in range(3):
        data_dir = tables(road_objects=[{"row_id": row_id}])
    flat_objects_export(spark, data_dir, str(out), single_file=True)
    assert list(map(len, read_csv_parts(out / "objects.csv"))) == [4]


def test_spark_job_count_does_not_scale_with_table_count(spark, out):
    def count_publish_jobs(n_tables: int) -> int:
        folders_df = spark.range(n_tables).selectExpr(
            "id", "concat('type_id=', id, '/') AS folder"
        )
        cells_expr = "CAST(sequence(0, id) AS ARRAY<STRING>)"
        records_df = folders_df.selectExpr(
            "folder", "1L AS row_key", f"struct({cells_expr}) AS record"
        )
        tracker = spark.sparkContext.statusTracker()
        last_job_id = max(tracker.getJobIdsForGroup(), default=-1)
        table_set = TableSet(
            folders_df.selectExpr("folder", f"{cells_expr} AS header"), records_df
        )
        publish_tables(table_set, f"{out}/{n_tables}", "csv")
        return max(tracker.getJobIdsForGroup()) - last_job_id

    spark.range(1).count()
    assert count_publish_jobs(60) <= count_publish_jobs(2) + 1
    numbers = list(map(str, range(60)))
    assert read_csv_table(out / "60/type_id=59") == (numbers, [numbers])


def test_each_download_is_written_to_one_file_in_pagination_order(
    spark, tables, out, either_size
):
    first_record = {
        "geometri": {"wkt": "POINT (1 2)"},
        "id": 1,
        "a;b": 'x"\r\n\n;',
        "tom": {},
    }
    segments = [segment(7, fase="A"), segment(8), segment(9, nummer=99999)]
    data_dir = tables(
        object_pages=[
            make_response(1, make_page_body([first_record, "{}"], "page/3")),
            make_response(
                2, make_page_body([{"id": 1, "liste": [1.50, None]}], "page/1")
            ),
            *[make_response(3, make_page_body([{"ID": "", "id": 3}, {}], "page/2"))]
            * 2,
            make_response(4, make_page_body([{"id": 4}], "page/5")),
            make_response(6, make_page_body([{"id": 6}], None), download_id=2),
        ],
        segment_pages=[
            make_response(
                1, make_page_body([segments[0] | {"only": 1}, *segments[1:]], "lost")
            )
        ],
    )
    for _ in range(2):
        result_df = download_files_export(
            spark, data_dir, str(out), file_name="{source} {download_id}"
        )
    header = ["id", "a;b", "geometri.wkt", "ID", "liste"]
    road_columns = [
        f"vegsystemreferanse.vegsystem.{name}"
        for name in ("vegkategori", "fase", "nummer")
    ]
    assert sorted(result_df.collect()) == [
        ("objects 1.csv", 1, header, 1, "POINT (1 2)", 3),
        ("objects 1.csv", 2, header, 3, None, 1),
        ("objects 1.csv", 3, header, None, None, 0),
        ("objects 1.csv", 4, header, 1, None, 2),
        (
            "segments 1.csv",
            1,
            ["segment_id", "veglenkesekvensid", "only", *road_columns],
            8,
            None,
            5,
        ),
    ]
    file_contents = {
        file.name: file.read_bytes().decode() for file in (out / "files").glob("*.csv")
    }
    assert sorted(file_contents) == ["objects 1.csv", "objects 2.csv", "segments 1.csv"]
    assert file_contents["objects 1.csv"] == (
        '\ufeffid;"a;b";geometri.wkt;ID;liste\n'
        '1;"x""\r\n\n;";POINT (1 2);;\n3;;;;\n;;;;\n1;;;;[1.5,null]\n'
    )
    stop_reasons = {
        row["file_name"]: row["stop_reason"]
        for row in read_parquet_rows(out / "incomplete")
    }
    assert stop_reasons == {"objects 2.csv": "terminal", "segments 1.csv": "missing"}


@pytest.mark.parametrize(
    "job", [download_files_export, flat_pages_export, page_objects_export]
)
def test_empty_response_logs_produce_no_rows(spark, tables, job):
    assert job(spark, tables()).collect() == []


def test_records_without_fields_are_preserved(spark, tables):
    bodies = {1: [{}, {}], 2: [{"": None}, {"": "x"}]}
    responses = [
        make_response(n, make_page_body(body, "lost"), download_id=n)
        for n, body in bodies.items()
    ]
    result_df = download_files_export(
        spark, tables(object_pages=responses), file_format="TXT"
    )
    assert sorted(result_df.drop("record_id", "wkt").collect()) == [
        ("objects_1.txt", 1, [], 0),
        ("objects_1.txt", 2, [], 0),
        ("objects_2.txt", 1, [""], 0),
        ("objects_2.txt", 2, [""], 1),
    ]


def test_download_file_name_collision_is_rejected(spark, tables):
    data_dir = tables(
        object_pages=[make_response(n, None, download_id=n) for n in (1, 2)]
    )
    with pytest.raises(ValueError, match="same file"):
        download_files_export(spark, data_dir, file_name="{source}")


def flatten_record(record: dict, prefix: str = "") -> dict:
    fields = (
        record.items()
        if prefix
        else sorted(record.items(), key=lambda item: type(item[1]) is dict)
    )
    cells = {}
    for key, value in fields:
        path = prefix + key
        cells |= (
            flatten_record(value, f"{path}.") if type(value) is dict else {path: value}
        )
    return cells


def follow_pagination(responses: list[dict]) -> list[dict]:
    """Follow one download's next-page links as a client would and return the flattened records."""
    pages = {}
    url = responses[0]["request_url"]
    records = []
    for response in responses:
        try:
            body = json.loads(response["body"] or "")
        except ValueError:
            continue
        if response["status"] == 200 and isinstance(body, dict):
            pages.setdefault(response["request_url"], body)
    while page := pages.pop(url, None):
        metadata = page.get("metadata") or {}
        next_url = (metadata.get("neste") or {}).get("href")
        if (metadata.get("returnert") or 0) <= 0 or next_url in (None, "", url):
            break
        records += [
            flatten_record(item)
            for item in page.get("objekter") or []
            if isinstance(item, dict)
        ]
        url = next_url
    return records


def downloaded_rows(data_dir: Path):
    for source, id_key in (("objects", "id"), ("segments", "segment_id")):
        responses_by_download = defaultdict(list)
        for response in read_parquet_rows(data_dir / f"{source[:-1]}_pages.parquet"):
            responses_by_download[response["download_id"]].append(response)
        for download_id, responses in responses_by_download.items():
            records = follow_pagination(
                sorted(responses, key=lambda response: response["page_id"])
            )
            header = list(dict.fromkeys(path for record in records for path in record))
            if source == "segments":
                road_prefix = "vegsystemreferanse.vegsystem."
                records = [r for r in records if r.get(f"{road_prefix}fase") == "V"]
                records = [r for r in records if r.get(f"{road_prefix}nummer") != 99999]
            for row_no, record in enumerate(records, 1):
                n_non_empty = sum(value not in (None, "") for value in record.values())
                cells = record.get(id_key), record.get("geometri.wkt") or None
                yield f"{source}_{download_id}.csv", row_no, header, *cells, n_non_empty


def test_sample_downloads_match_reference_client(spark, data_root):
    rows = download_files_export(spark, str(data_root / "sf0.01")).collect()
    assert sorted(map(tuple, rows)) == sorted(downloaded_rows(data_root / "sf0.01"))
