"""Test workbook exports by reading them back with the standard library's ZIP and XML readers."""

import re
import zipfile
from pathlib import Path
from xml.etree import ElementTree

from kerbline.plans.exports import local_roads_export
from kerbline.plans.feature_tables import feature_workbooks_export
from kerbline.session import ROWS_PER_TASK
from kerbline.sinks.formats import write_export
from tests.builders import (
    read_csv_table,
    make_page_body,
    read_parquet_rows,
    make_response,
)


def cell_value(cell: ElementTree.Element):
    text = "".join(cell.itertext())
    if cell.get("t") == "inlineStr":
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)
    if cell.get("t") == "b":
        return text == "1"
    return float(text) if text else None


def read_sheets(directory: Path) -> list[list[tuple]]:
    sheets = []
    for file in sorted(directory.iterdir()):
        assert file.suffix == ".xlsx"
        with zipfile.ZipFile(file) as package:
            parts = {
                name: ElementTree.XML(package.read(name)) for name in package.namelist()
            }
        sheet = parts["xl/" + parts["xl/_rels/workbook.xml.rels"][0].get("Target")]
        sheets.append(
            [tuple(map(cell_value, row)) for row in sheet.iterfind(".//{*}row")]
        )
    return sheets


def test_cell_values_round_trip_and_long_table_is_split_across_workbooks(
    spark, tmp_path, configure
):
    configure({ROWS_PER_TASK: 2})
    texts = [" <å> & 😀 ", "two\r\nlines\0", "_x0041_", "=1+1", None]
    rows = [(n, text, n / 3, n > 1, 2**60, [n, None]) for n, text in enumerate(texts)]
    schema = (
        "n long, `a.b` string, share double, flag boolean, big long, list array<long>"
    )
    output_dir = tmp_path / "på disk"
    write_export(
        spark.createDataFrame(rows, schema).coalesce(1), str(output_dir), "xlsx"
    )
    sheets = read_sheets(output_dir)
    assert [sheet[0] for sheet in sheets] == [
        ("n", "a.b", "share", "flag", "big", "list")
    ] * 3
    assert [row for sheet in sheets for row in sheet[1:]] == [
        (*row[:4], str(2**60), f"[{row[0]},null]") for row in rows
    ]


def test_text_over_cell_limit_is_split_into_continuation_cells_without_loss(spark, out):
    wkt = f"LINESTRING Z ({', '.join(f'{250_000 + n}.25 6691541.55 159.8' for n in range(3000))})"
    note = "😀" * 20_000
    write_export(
        spark.createDataFrame([(wkt, note, 1)], ["wkt", "note", "n"]), str(out), "xlsx"
    )
    ((header, row),) = read_sheets(out)
    cells = dict(zip(header, row, strict=False))
    for label, text in zip(row[3::2], row[4::2], strict=True):
        cells[label.removesuffix(" (continued)")] += text
    assert cells == {"wkt": wkt, "note": note, "n": 1}
    assert max(len(str(cell).encode("utf-16-le")) for cell in row) == 2 * 32_767


def test_empty_result_exports_header_only(spark, tables, out):
    local_roads_export(spark, tables(), str(out), file_format="Excel")
    ((header,),) = read_sheets(out / "road_network.xlsx")
    assert header[0] == "segment_id"


NOTES = [" =1+1\r\n<å> ", "_x0041\r_x0042_", "😀" * 40_000, "", "NULL"]


def write_note_tables(tables) -> str:
    def make_object(note_index: int, county: int = 50) -> dict:
        attributes = [{"id": 1, "verdi": NOTES[note_index]}]
        return {
            "id": 2**60 + note_index,
            "egenskaper": attributes,
            "lokasjon": {"fylker": [county]},
        }

    attribute_types = [
        {"id": 2, "navn": "Geometri, linje"},
        {"id": 1, "navn": "Merknad"},
    ]
    return tables(
        catalogue_types=[
            {"type_id": 487, "navn": "Kant", "egenskapstyper": attribute_types}
        ],
        object_pages=[
            make_response(
                2,
                make_page_body(
                    [make_object(3), make_object(0, county=3), make_object(4)], "next"
                ),
            ),
            make_response(
                1,
                make_page_body(
                    [make_object(0), make_object(1), make_object(2)], "next"
                ),
            ),
            make_response(3, make_page_body([make_object(0)], None)),
            make_response(4, make_page_body([make_object(0)], "next"), type_id=9),
        ],
    )


def assert_notes_preserved(result_df) -> None:
    headers = ["ET_2.Geometri, linje", "ET_1.Merknad"]
    assert sorted(map(tuple, result_df.collect())) == [
        (487, n + 1, 2**60 + n, None, headers, [None, note or None], [50], None)
        for n, note in enumerate(NOTES)
    ]


def test_feature_workbooks_split_at_row_limit_and_round_trip(spark, tables, out):
    data_dir = write_note_tables(tables)
    for _ in range(2):
        assert_notes_preserved(
            feature_workbooks_export(spark, data_dir, str(out), rows_per_workbook=2)
        )
    sheets = read_sheets(out / "features" / "type_id=487")
    assert [len(sheet) - 1 for sheet in sheets] == [2, 2, 1]
    header = sheets[2][0]
    assert (header[0], header[8], header[-1]) == (
        "objektId",
        "ET_2.Geometri, linje.Målemetode",
        "Har_egengeometri",
    )
    skip_reasons = {
        row["page_id"]: row["reason"]
        for row in read_parquet_rows(out / "pages_left_out")
    }
    assert skip_reasons == {3: "terminal", 4: "uncatalogued"}
    assert read_parquet_rows(out / "uncatalogued") == [{"type_id": 9}]


def test_feature_workbooks_fall_back_to_ordered_csv_for_unknown_format(
    spark, tables, out, caplog
):
    data_dir = write_note_tables(tables)
    result_df = feature_workbooks_export(
        spark, data_dir, str(out), file_format="ods", quality=False
    )
    assert_notes_preserved(result_df)
    header, records = read_csv_table(out / "features" / "type_id=487")
    assert header[7:9] == ["ET_2.Geometri, linje", "ET_1.Merknad"]
    assert [record[8] for record in records] == NOTES
    assert "Unknown format 'ods'" in caplog.text
