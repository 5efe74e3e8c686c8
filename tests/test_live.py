"""Tests for the jobs that call the registry API, using a mock HTTP transport.

All URLs, credentials and tokens are dummy test values.
"""

import io
import json
import urllib.error
import urllib.request
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, min_by

from kerbline.plans import downloads, feature_tables, live
from kerbline.service import NO_RESPONSE, ServiceClient, send_http
from kerbline.sinks.outputs import JobOutput
from kerbline.sources.pages import parse_pages
from kerbline.sources.read_service import fetch_pages
from kerbline.sources.tables import read_table
from tests.builders import make_page_body, read_parquet_rows

READ = "https://read.example"
WRITE = "https://write.example"


def make_mock_transport(responses: dict[str, list[tuple[int, str]]], log_path: Path):
    """Build a transport that returns each URL's responses in order and logs requests to a file."""

    def transport(method, url, headers, body):
        with log_path.open("a") as log:
            log.write(json.dumps({"url": url, "headers": headers, "body": body}) + "\n")
        queue = responses.get(f"{url} {headers.get('X-Request-ID')}") or responses.get(
            url
        )
        if not queue:
            raise ConnectionResetError
        return queue.pop(0) if len(queue) > 1 else queue[0]

    return transport


def read_recorded_requests(log_path: Path) -> list[dict]:
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_download_paginates_retries_and_writes_tables(
    spark, tables, out, configure, tmp_path
):
    configure({"spark.kerbline.readUrl.prod": READ + "/"})
    types_url = f"{READ}/datakatalog/api/v1/vegobjekttyper/487?inkluder="
    network_url = f"{READ}/vegnett/api/v4/veglenkesekvenser/segmentert?a=b"
    responses = {
        f"{READ}/vegobjekter/487?fylke=50": [
            (200, make_page_body([{"id": 1}], f"{READ}/2"))
        ],
        f"{READ}/2": [
            (503, ""),
            (200, '{"cut'),
            (200, make_page_body([{"id": 2}], f"{READ}/3")),
        ],
        f"{READ}/3": [(200, make_page_body([], f"{READ}/never"))],
        f"{READ}/vegobjekter/50?": [(200, make_page_body([{}], f"{READ}/lost"))],
        network_url: [(200, make_page_body([{}], f"{READ}/x"))],
        f"{READ}/x": [(200, make_page_body([{}], f"{READ}/y"))],
        f"{READ}/y": [(200, make_page_body([{}], f"{READ}/x"))],
        f"{READ}/datakatalog/api/v1/versjon": [(200, '{"versjon": "2.50"}')],
        f"{types_url}egenskapstyper": [
            (200, '{"egenskapstyper": [{"id": 1, "navn": "A"}]}')
        ],
        f"{types_url}relasjonstyper": [
            (200, '{"navn": "Kant", "relasjonstyper": {"barn": []}}')
        ],
    }
    data_dir = tables(
        extract_requests=[
            {"extract_id": 1, "type_id": 487, "query_string": "fylke=50"},
            {"extract_id": 2, "type_id": 50},
        ]
    )
    log_path = tmp_path / "calls"
    options = {"segment_requests": ("a=b",), "pause_seconds": 0, "pages_per_leg": 2}

    def run_download():
        summary_df = live.live_registry_download(
            spark,
            data_dir,
            str(out),
            **options,
            transport=make_mock_transport(responses, log_path),
        )
        return sorted(
            summary_df.select("download_id", "pages_kept", "stop_reason").collect()
        )

    assert run_download() == [(0, 3, "loop"), (1, 2, "empty"), (2, 1, "missing")]
    urls = [request["url"] for request in read_recorded_requests(log_path)]
    assert [urls.count(f"{READ}/{name}") for name in ("2", "lost", "never")] == [
        3,
        3,
        0,
    ]
    assert run_download() and len(read_recorded_requests(log_path)) == len(urls)

    (catalogue_type,) = read_parquet_rows(out / "catalogue_types.parquet")
    assert (catalogue_type["navn"], catalogue_type["egenskapstyper"][0]["navn"]) == (
        "Kant",
        "A",
    )
    assert (
        read_parquet_rows(out / "catalogue_versions.parquet")[0]["body"]
        == '{"versjon": "2.50"}'
    )
    features_df = feature_tables.feature_table_export(spark, str(out))
    assert {row.object_id for row in features_df.collect()} == {1, 2}


def test_replayed_log_fetch_counts_match_page_chain_walk(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    page_log_df = read_table(spark, data_dir, "object_pages")
    # Downloads share URLs, so give each one its own path prefix on the mock service.
    rewrite_args = f"'https://[^/]*', concat('{READ}/', download_id)"
    replay_df = page_log_df.distinct().withColumns(
        {
            name: expr(f"regexp_replace({name}, {rewrite_args})")
            for name in ("request_url", "body")
        }
    )
    responses = defaultdict(list)
    for row in replay_df.orderBy("page_id").collect():
        responses[row.request_url].append((row.status, row.body or ""))

    def transport(method, url, headers, body):
        return responses[url].pop(0) if responses[url] else (404, "")

    start_urls_df = replay_df.groupBy("download_id", "type_id").agg(
        min_by("request_url", "page_id").alias("request_url")
    )
    client = ServiceClient(READ, "tests", 4, transport, pause_seconds=0)
    fetched_df = fetch_pages(
        start_urls_df,
        client,
        JobOutput(None, "replay", [page_log_df]),
        "objects",
        pages_per_leg=5,
    )
    counts = (
        parse_pages(fetched_df, {}).groupBy("download_id").sum("returnert").collect()
    )
    summary_df = downloads.page_chain_walk(spark, data_dir).filter(
        "source = 'objects' AND fetched > 0"
    )
    expected = {row.download_id: row.fetched for row in summary_df.collect()}
    assert {download_id: count for download_id, count in counts if count} == expected


@pytest.fixture
def write_service(configure, monkeypatch) -> dict:
    configure({"spark.kerbline.writeUrl.test": WRITE, live.DRY_RUN_HEADER: "X-Dry"})
    monkeypatch.setenv(live.USERNAME, "someone")
    monkeypatch.setenv(live.PASSWORD, "made-up")
    auth_body = '<tokens xmlns="urn:example"><idToken>t0</idToken></tokens>'
    links = json.dumps([{"rel": "start", "src": f"{WRITE}/go"}])
    return {
        f"{WRITE}/rest/v1/oidc/authenticate": [(200, auth_body)],
        f"{WRITE}/rest/v3/endringssett/validator": [
            (200, '{"fremdrift": "UTF\\u00d8RT"}')
        ],
        f"{WRITE}/rest/v3/endringssett": [(201, links)],
        f"{WRITE}/go": [(202, "")],
    }


def test_submit_registers_and_starts_only_valid_changesets_and_is_idempotent(
    spark, tables, out, tmp_path, write_service
):
    external_links = json.dumps(
        [{"rel": "start", "src": "https://elsewhere.example/go"}]
    )
    responses = write_service | {
        f"{WRITE}/rest/v3/endringssett/validator bad": [
            (200, '{"fremdrift": "AVVIST"}')
        ],
        f"{WRITE}/rest/v3/endringssett astray": [(201, external_links)],
    }
    environments = {"good": "test", "bad": "test", "astray": "test", "other": "prod"}
    data_dir = tables(
        submissions=[
            {
                "request_id": name,
                "environment": env,
                "dryrun": False,
                "document": f'"{name}"',
            }
            for name, env in environments.items()
        ]
    )
    log_path = tmp_path / "calls"
    for _ in range(2):
        result_df = live.live_changeset_submit(
            spark,
            data_dir,
            str(out),
            transport=make_mock_transport(responses, log_path),
        )
    assert sorted(
        result_df.select("request_id", "validated", "registered", "started").collect()
    ) == [
        ("astray", True, True, False),
        ("bad", False, False, False),
        ("good", True, True, True),
    ]
    good_calls = [
        call
        for call in read_recorded_requests(log_path)
        if call["headers"].get("X-Request-ID") == "good"
    ]
    assert [call["body"] for call in good_calls] == ['"good"', '"good"', None]
    assert [call["headers"].get("X-Dry") for call in good_calls] == [None, "JA", None]
    assert {call["headers"]["Authorization"] for call in good_calls} == {"Bearer t0"}
    assert all(
        call["url"].startswith(WRITE) for call in read_recorded_requests(log_path)
    )


def test_submits_saved_files_with_dry_run_disabled(spark, tmp_path, write_service):
    (tmp_path / "set.json").write_text('{\n "lukk": {}\n}')
    log_path = tmp_path / "calls"
    options = {"documents": str(tmp_path / "set.json"), "dryrun": False}
    result_df = live.live_changeset_submit(
        spark, "", **options, transport=make_mock_transport(write_service, log_path)
    )
    assert [row.started for row in result_df.collect()] == [True]
    assert read_recorded_requests(log_path)[2]["headers"]["X-Dry"] == "NEI"


def test_submit_aborts_on_failed_authentication_or_invalid_environment(
    spark, tables, tmp_path, write_service
):
    unauthorized_transport = make_mock_transport(
        dict.fromkeys(write_service, [(401, "")]), tmp_path / "calls"
    )
    with pytest.raises(PermissionError):
        live.live_changeset_submit(spark, tables(), transport=unauthorized_transport)
    for environment, message in (
        ("Prod", "Unknown environment"),
        ("prod", "writeUrl.prod"),
    ):
        with pytest.raises(ValueError, match=message):
            live.live_changeset_submit(
                spark,
                tables(),
                environment=environment,
                transport=unauthorized_transport,
            )
    assert len(read_recorded_requests(tmp_path / "calls")) == 1


def test_default_transport_returns_http_errors_and_records_connection_failures(
    monkeypatch,
):
    def raise_http_error(request, timeout):
        assert (request.full_url, request.data) == (f"{READ}/?a=%C3%A5,b", "ø".encode())
        assert request.headers == {}
        raise urllib.error.HTTPError(
            request.full_url, 503, "", {}, io.BytesIO("prøv".encode())
        )

    def raise_url_error(request, timeout):
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert send_http("POST", f"{READ}/?a=å,b", {"Authorization": "t0"}, "ø") == (
        503,
        "prøv",
    )
    monkeypatch.setattr(urllib.request, "urlopen", raise_url_error)
    assert ServiceClient(READ, "tests", 1).call("GET", READ).status == NO_RESPONSE
