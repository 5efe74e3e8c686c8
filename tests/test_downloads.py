"""Tests for landed page files, quarantine and pagination chains. Failed responses are synthetic."""

import random

from kerbline.plans import downloads
from tests.builders import make_page_body, read_parquet_rows, make_response


def test_page_files_are_fully_parsed_and_terminal_pages_are_optional(
    spark, tmp_path, out
):
    pages_dir = tmp_path / "pages" / "monday"
    pages_dir.mkdir(parents=True)
    first_object = {
        "id": 1,
        "metadata": {"type": {"id": 50}},
        "geometri": {"wkt": "POINT (1 2)"},
    }
    (pages_dir / "1.json").write_text(
        make_page_body([None, first_object], "next").replace(", ", ",\n")
    )
    (pages_dir / "2.json").write_text(make_page_body([{"id": 2}], ""))

    def scan(name: str, **options) -> list:
        objects_df = downloads.page_objects_scan(
            spark, "", f"{out}/{name}", page_files=str(pages_dir.parent), **options
        )
        return sorted(
            objects_df.select("object_id", "pos", "type_id", "terminal").collect()
        )

    assert scan("all") == [(1, 1, 50, False), (2, 0, None, True)]
    assert scan("strict", keep_terminal=False) == [(1, 1, 50, False)]
    assert (
        read_parquet_rows(out / "strict/objects")[0]["geometri"]["wkt"] == "POINT (1 2)"
    )


def test_invalid_responses_are_quarantined_and_urls_listed_for_retry(
    spark, tables, out
):
    failed = make_response(2, "<html>", status=503, request_url="b")
    truncated = make_response(3, '{"obj', request_url="b")
    data_dir = tables(
        object_pages=[
            make_response(1, make_page_body([{}], "b")),
            failed,
            failed,
            truncated,
        ]
    )
    for _ in range(2):
        downloads.response_triage(spark, data_dir, f"{out}/triage")
    quarantined = read_parquet_rows(out / "triage/quarantine")
    assert sorted((row["body"], row["verdict"]) for row in quarantined) == [
        ("<html>", "http_error"),
        ('{"obj', "malformed"),
    ]
    downloads.download_resume_points(spark, data_dir, f"{out}/resume")
    (retry_row,) = read_parquet_rows(out / "resume/fetch_again")
    assert (retry_row["url"], retry_row["attempts"], retry_row["last_status"]) == (
        "b",
        2,
        200,
    )


def test_page_chains_are_traversed_regardless_of_log_order(spark, tables):
    def make_chain(
        download_id: int, page_ids: list[int], last_link: str | None
    ) -> list[dict]:
        links = [f"u{n}" for n in range(1, len(page_ids))] + [last_link]
        return [
            make_response(
                page_id,
                make_page_body([{}, {}], link),
                download_id=download_id,
                request_url=f"u{n}",
            )
            for n, (page_id, link) in enumerate(zip(page_ids, links, strict=True))
        ]

    shuffled_ids = [1000, *random.Random(1).sample(range(1001, 1060), 59)]
    rows = (
        make_chain(1, list(range(500)), None)
        + make_chain(2, shuffled_ids, "u17")
        + make_chain(3, [2000], "lost")
    )
    chains_df = downloads.page_chain_walk(spark, tables(object_pages=rows)).drop(
        "source", "success"
    )
    assert sorted(chains_df.collect()) == [
        (1, 499, 998, 1000, "terminal", "u499"),
        (2, 60, 120, 120, "loop", "u17"),
        (3, 1, 2, 2, "missing", "lost"),
    ]


def test_small_and_large_downloads_export_identical_rows(spark, tables, either_size):
    records = [{"id": n, "two\nlines": f'say "{n}"\n;'} for n in range(20)]
    nested_record = {"id": None, "a": {"b": {"c": {"d": {"e": {"f": "12"}}}}}}
    first_page = make_response(
        1, make_page_body([*records, None, {}], "b"), request_url="a"
    )
    rows = [
        first_page,
        first_page,
        make_response(2, make_page_body([nested_record], "a"), request_url="b"),
        make_response(3, None, download_id=2),
        make_response(4, make_page_body([{}], "lost"), download_id=3),
    ]
    actual = downloads.download_files_export(spark, tables(object_pages=rows)).collect()
    header = ["id", "two\nlines", "a.b.c.d.e.f"]
    assert sorted(actual) == [
        *(("objects_1.csv", n + 1, header, n, None, 2) for n in range(20)),
        ("objects_1.csv", 21, header, None, None, 0),
        ("objects_1.csv", 22, header, None, None, 1),
        ("objects_3.csv", 1, [], None, None, 0),
    ]
