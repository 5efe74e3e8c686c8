"""Test reading and writing one JSON file per changeset, verified with the standard library."""

import json

import pytest
from pyspark.errors import PythonException

from kerbline.plans.changesets import changeset_files_round_trip
from kerbline.sinks import set_files
from kerbline.sinks.outputs import publish
from kerbline.sinks.task_files import write_named_files
from kerbline.sources.json_lists import split_json_files
from kerbline.sources.set_files import read_set_files
from tests.builders import make_changeset, make_entry, read_parquet_rows


def document(operation: str, entries: list[dict]) -> dict:
    return {operation: {"vegobjekter": entries}, "datakatalogversjon": "2.41"}


def test_writes_one_indented_file_per_valid_changeset_idempotently(spark, tables, out):
    operations = [
        "Lukk",
        "Gjenopprett",
        "Oppdater",
        "Registrer",
        "lukk",
        "DelvisOppdater",
    ]
    data_dir = tables(
        change_sets=[
            make_changeset(changeset_id, name)
            for changeset_id, name in enumerate(operations, 1)
        ],
        change_entries=[
            make_entry(2, 1, 10, lukkedato="i går", kaskade=True),
            make_entry(1, 1, 11),
            make_entry(3, 2, 12),
            make_entry(4, 2, 12, 2),
            make_entry(5, 3, 13, egenskaper="[1,"),
            make_entry(6, 4, 14),
            make_entry(7, 6, 15, stedfesting='{\n"punkt": []}'),
        ],
    )
    first_run = sorted(
        changeset_files_round_trip(spark, data_dir, str(out)).collect(), key=str
    )
    assert (
        sorted(changeset_files_round_trip(spark, data_dir, str(out)).collect(), key=str)
        == first_run
    )

    file_contents = {
        file.name: file.read_text("utf-8") for file in (out / "sets").glob("[!._]*")
    }
    assert sorted(file_contents) == ["1.json", "3.json", "4.json", "6.json"]
    close_entries = [
        {
            "lukkedato": close_date,
            "kaskadelukking": cascade,
            "typeId": 50,
            "vegobjektId": n,
            "versjon": 1,
        }
        for close_date, cascade, n in ((None, "NEI", 11), ("i går", "JA", 10))
    ]
    for name, content in ("1.json", document("lukk", close_entries)), (
        "3.json",
        document("oppdater", []),
    ):
        assert (
            file_contents[name]
            == json.dumps(content, indent=4, ensure_ascii=False) + "\n"
        )
    (update_entry,) = json.loads(file_contents["6.json"])["delvisOppdater"][
        "vegobjekter"
    ]
    assert update_entry["stedfesting"] == {"punkt": []}
    assert [row["changeset_id"] for row in read_parquet_rows(out / "refused")] == [2]
    assert [row["entry_id"] for row in read_parquet_rows(out / "not_saved")] == [5]


def test_large_changeset_is_written_as_one_splittable_file(
    spark, tables, out, configure, either_size
):
    configure({"spark.sql.files.maxPartitionBytes": 50_021})
    entries = [make_entry(n, 1, 5000 - n) for n in reversed(range(3000))]
    data_dir = tables(change_sets=[make_changeset(1, "Fjern")], change_entries=entries)
    loaded_rows = changeset_files_round_trip(
        spark, data_dir, str(out), id_key="objektId"
    ).collect()
    written_entries = json.loads((out / "sets" / "1.json").read_text())["fjern"][
        "vegobjekter"
    ]
    assert [entry["objektId"] for entry in written_entries] == [
        5000 - n for n in range(3000)
    ]
    assert sorted((row.pos, row.object_id) for row in loaded_rows) == [
        (n, 5000 - n) for n in range(3000)
    ]


def test_writer_task_receives_bounded_chunk_count_and_size(
    spark, tables, out, monkeypatch, either_size
):
    chunk_sizes = []

    def write_spy(df, *args):
        chunk_sizes.extend(len(row.text) for row in df.collect())
        return write_named_files(df, *args)

    monkeypatch.setattr(set_files, "write_named_files", write_spy)
    entries = [make_entry(n, 1, 5000 - n) for n in reversed(range(1000))]
    data_dir = tables(change_sets=[make_changeset(1, "Fjern")], change_entries=entries)
    changeset_files_round_trip(spark, data_dir, str(out))
    content = json.loads(text := (out / "sets" / "1.json").read_text())
    assert text == json.dumps(content, indent=4) + "\n"
    written_ids = [entry["vegobjektId"] for entry in content["fjern"]["vegobjekter"]]
    assert written_ids == [5000 - n for n in range(1000)]
    assert len(chunk_sizes) < 50 and max(chunk_sizes) < 9000


def test_corrupt_files_are_reported_and_yield_no_entries(spark, tmp_path):
    content = document("fjern", [{"objektId": n} for n in range(5)])
    valid_json = json.dumps(content, indent=4)
    # These corruption cases are synthetic.
    corrupt_files = {
        "cut": valid_json[:-30],
        "holed": valid_json.replace(": 2\n", ": \n"),
        "empty": "",
        "x": "{}",
    }
    for name, text in {
        "compact": json.dumps(content),
        "whole": valid_json,
        **corrupt_files,
    }.items():
        (tmp_path / f"{name}.json").write_text(text)
    loaded_df, unreadable_df = read_set_files(spark, str(tmp_path))
    assert sorted(
        (row.file_name, row.pos, row.object_id) for row in loaded_df.collect()
    ) == [(name, n, n) for name in ("compact.json", "whole.json") for n in range(5)]
    assert {row.file_name for row in unreadable_df.collect()} == {
        f"{name}.json" for name in corrupt_files
    }


def test_parallel_read_of_large_files_preserves_order_for_any_formatting(
    spark, tmp_path, configure, either_size
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 20_011,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    notes = ['},{"objektId": 0}', "\\", '\\"{', "[[", "å{", ""]
    entries = [
        {"note": notes[n % 6], "objektId": n, "more": [{"a": {}}, {}]}
        for n in range(900)
    ]
    entries[300:300] = [None, "{"]
    content = document("oppdater", entries)
    content["oppdater"] = {
        "before": [{"objektId": -1}] * 3,
        **content["oppdater"],
        "x": {"y": {}},
    }
    layouts = {
        "compact": json.dumps(content, separators=(",", ":")),
        "airy": "\ufeff "
        + json.dumps(content, separators=("\r\n,\t", " : "), ensure_ascii=False),
    }
    # The extra trailing brace in the third file is a synthetic corruption case.
    for name, text in (layouts | {"overlong": layouts["compact"] + "{"}).items():
        (tmp_path / f"{name}.json").write_bytes(text.encode())
    assert (
        spark.read.text(f"{tmp_path}/compact.json", lineSep="{").rdd.getNumPartitions()
        > 1
    )

    loaded_df, unreadable_df = read_set_files(spark, str(tmp_path))
    expected_ids = [*range(300), None, None, *range(300, 900)]
    assert sorted(loaded_df.select("file_name", "pos", "object_id").collect()) == [
        (f"{name}.json", *pos_and_id)
        for name in sorted(layouts)
        for pos_and_id in enumerate(expected_ids)
    ]
    assert unreadable_df.collect() == [("overlong.json",)]
    frames = split_json_files(spark, str(tmp_path), depth=3).frames.collect()
    assert max(len(row.frame) for row in frames) < 600


def test_write_failure_reports_file_name_and_publishes_nothing(spark, out):
    def failing_writer(stream, rows):
        raise OSError("no space left")

    df = spark.range(1).selectExpr("'7.json' AS file_name", "id")
    with pytest.raises(PythonException, match="Could not write 7.json"):
        publish(
            spark,
            str(out / "sets"),
            lambda path: write_named_files(df, path, "id", failing_writer),
        )
    assert not list(out.iterdir())
