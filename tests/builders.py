"""Test data builders for registry rows and tables, and readers for job output."""

import csv
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbline.schemas import TABLES, table_ddl


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after 2025-07-01 00:00 UTC."""
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append a part file of rows to each named table; create any other missing tables as empty."""
    for name, fields in TABLES.items():
        table_dir = Path(folder, f"{name}.parquet")
        if name in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(table_ddl(fields)))
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows.get(name, []), schema), table_dir / "_landing"
            )
            (table_dir / "_landing").rename(part_file)
    return str(folder)


def make_delivery(
    row_id: int, object_id: int, versjon: int | None = 1, type_id: int = 487, **fields
):
    metadata = {"versjon": versjon, **fields.pop("metadata", {})}
    base_fields = {
        "row_id": row_id,
        "fetched_at": timestamp_at(row_id),
        "type_id": type_id,
        "id": object_id,
    }
    return {**base_fields, "metadata": metadata, **fields}


def make_page_body(elements: list, next_url: str | None) -> str:
    metadata = {"returnert": len(elements), "neste": {"href": next_url}}
    return json.dumps({"objekter": elements, "metadata": metadata}, ensure_ascii=False)


def make_response(page_id: int, body: str | None, **fields) -> dict:
    request_fields = {
        "download_id": 1,
        "type_id": 487,
        "request_url": f"page/{page_id}",
    }
    response_fields = {"fetched_at": timestamp_at(page_id), "status": 200, "body": body}
    return {"page_id": page_id, **request_fields, **response_fields, **fields}


def segment(
    segment_id: int | None, fase: str | None = "V", nummer: int | None = 6, **fields
):
    road_reference = {"vegsystem": {"vegkategori": "E", "fase": fase, "nummer": nummer}}
    return {
        "segment_id": segment_id,
        "veglenkesekvensid": 1,
        "vegsystemreferanse": road_reference,
        **fields,
    }


def make_changeset(changeset_id: int, operation: str, minute: float = 0) -> dict:
    base_fields = {"operation": operation, "type_id": 50}
    return {
        "changeset_id": changeset_id,
        **base_fields,
        "created_at": timestamp_at(minute),
    }


def make_entry(
    entry_id: int, changeset_id: int, object_id: int, versjon: int = 1, **fields
) -> dict:
    base_fields = {
        "object_id": object_id,
        "versjon": versjon,
        "added_at": timestamp_at(entry_id),
    }
    return {"entry_id": entry_id, "changeset_id": changeset_id, **base_fields, **fields}


def read_csv_parts(folder: Path) -> list[list[list[str]]]:
    """Read the records of each part file without Spark, asserting that it starts with a UTF-8 BOM."""
    records_by_file = []
    for part_file in sorted(folder.glob("part-*")):
        assert part_file.read_bytes().startswith(b"\xef\xbb\xbf")
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            records_by_file.append(list(csv.reader(csv_file, delimiter=";")))
    return records_by_file


def read_csv_table(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and all data rows, asserting that every part file has the same header."""
    records_by_file = read_csv_parts(folder)
    assert len({tuple(records[0]) for records in records_by_file}) == 1
    return records_by_file[0][0], [
        record for records in records_by_file for record in records[1:]
    ]


def read_json_lines(folder: Path) -> list[dict]:
    part_files = sorted(folder.rglob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_parquet_rows(folder: Path) -> list[dict]:
    return pq.read_table(folder).to_pylist()


def load_report(folder: Path) -> dict:
    return json.loads((folder / "_report.json").read_text())
