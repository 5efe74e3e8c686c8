"""Test WARC revisit resolution. The crawl records, URLs and credentials are made up for these tests."""

import random

import pyarrow as pa

from kerbline.llm.urls import canonicalize_url
from kerbline.llm.warc import parse_records, resolve_revisits
from tests.llm.corpora import sorted_tuples, frame

REVISIT_PROFILE_BASE = "http://netpreserve.org/warc/1.1/revisit"


def record(name, url, offset_seconds, status, *headers, payload=b"", warc=()):
    http_response = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + payload
    )
    timestamp = (
        f"2025-01-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
        if offset_seconds
        else "?"
    )
    fields = [
        "WARC/1.1",
        *warc,
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Profile: {REVISIT_PROFILE_BASE}/server-not-modified",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {timestamp}",
        f"Content-Length: {len(http_response)}",
    ]
    return "\r\n".join([*fields, "", ""]).encode() + http_response + b"\r\n\r\n"


def resolve(spark, records):
    raw_df = frame(spark, [(raw_record,) for raw_record in records], record=pa.binary())
    conflicting_columns_df = parse_records(raw_df).selectExpr(
        "*", "1 AS url", "2 AS stored", "3 AS outcome"
    )
    return resolve_revisits(conflicting_columns_df).collect()


def test_canonicalize_url(spark):
    cases = {
        "HTTP://user:pw@WWW.Example.COM.:80": "example.com/",
        " <https://example.com:443/a/./b/../%7ec%2f#top> ": "example.com/a/~c%2F",
        "http://example.com:443/A/b/..": "example.com:443/A/",
        "http://example.com/../?b=2&utm_source=x&a=2&&a=1": "example.com/?a=2&a=1&b=2",
        "http://[::1]:8080/100%?gclid=1": "[::1]:8080/100%",
        "dns:Example.com": "dns:Example.com",
        " ": None,
        None: None,
    }
    urls_df = frame(spark, [(url,) for url in cases], url=pa.string())
    assert dict(urls_df.selectExpr("url", canonicalize_url("url")).collect()) == cases


def test_revisit_inherits_payload_and_applies_allowed_header_updates(spark):
    payload = bytes(range(256)) * 2000 + b"\r\n\r\n"
    stored_headers = ['ETag: "1"', "Content-Length: 9", "Vary: a", "Vary: b"]
    stored_headers += ["X-Long: é\r\n  more", "TE: x"]
    revisit_headers = ['etag: W/"1"', "Content-Length: 0", "vary: c"]
    revisit_headers += ["Connection: X-Hop", "X-Hop: 1", "Age: 5"]
    (row,) = resolve(
        spark,
        [
            record(
                "full", "http://www.a.test/é", 1, 200, *stored_headers, payload=payload
            ),
            record("again", "HTTPS://a.test/é#top", 2, 304, *revisit_headers),
        ],
    )
    assert (row.outcome, row.response_id, row.status) == ("resolved", "full", 200)
    assert row.payload == payload
    assert list(map(tuple, row.headers)) == [
        ("Content-Length", "9"),
        ("X-Long", "é more"),
        ("etag", 'W/"1"'),
        ("vary", "c"),
        ("Age", "5"),
    ]


def test_outcomes_for_edge_case_records(spark, either_size):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Sun, 01 Dec 2024 08:00:00 GMT"
    digests = [["WARC-Payload-Digest: sha1:" + letter] for letter in "AB"]
    records = [
        record("too early", "http://a/", 1, 304, etag),
        *[record("a1", "http://a/", 1, 200, etag, last_modified, payload=b"one")] * 2,
        record("error", "http://a/", 2, 500, etag),
        record("marked", "http://a/", 3, 200, etag, warc=["WARC-Truncated: time"]),
        record("cut", "http://a/", 4, 200, etag, payload=b"much longer")[:-9],
        *[record("twice", "http://a/", 5, 304, etag)] * 2,
        record("by date", "http://a/", 5, 304, last_modified),
        record("bare", "http://a/", 5, 304),
        record("other tag", "http://a/", 5, 304, 'ETag: "2"', last_modified),
        record("b1", "http://b/", 1, 200, payload=b"tie 1"),
        record("b2", "http://b/", 1, 200, 'ETag: W/"1"', warc=digests[0]),
        record("weak", "http://b/", 2, 304, etag),
        record("no such", "http://b/", 2, 304, last_modified),
        record("same digest", "http://b/", 2, 304, warc=digests[0]),
        record("other digest", "http://b/", 2, 304, warc=digests[1]),
        record("undated", "http://c/", None, 200),
        record("after undated", "http://c/", 2, 304),
        record("no date", "http://a/", None, 304),
        record("no url", "", 2, 304),
        record(
            "same bytes",
            "http://a/",
            6,
            304,
            warc=[f"WARC-Profile: {REVISIT_PROFILE_BASE}/identical"],
        ),
        None,
        b"",
        b"\xff\xfe\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 2147483647\r\n\r\nx",
    ]
    actual = [
        (r.record_id, r.outcome, r.response_id, r.payload)
        for r in resolve(spark, records)
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        [
            ("too early", "no_response", None, None),
            *[("twice", "resolved", "a1", b"one")] * 2,
            ("by date", "resolved", "a1", b"one"),
            ("bare", "resolved", "a1", b"one"),
            ("other tag", "mismatch", "a1", None),
            ("weak", "mismatch", "b2", None),
            ("no such", "unverifiable", "b2", None),
            ("same digest", "resolved", "b2", b""),
            ("other digest", "mismatch", "b2", None),
            ("after undated", "no_response", None, None),
            ("no date", "invalid", None, None),
            ("no url", "invalid", None, None),
        ]
    )


def test_skewed_url_matches_brute_force(spark, either_size):
    rng = random.Random(1)
    visits = [(t, rng.choice("aaaabcdefg"), rng.random() < 0.15) for t in range(1, 400)]
    records = [
        record(
            t,
            f"http://{host}/",
            t,
            200 if has_payload else 304,
            payload=b"%d" % t * has_payload,
        )
        for t, host, has_payload in visits
    ]
    latest_payloads, expected = {}, {}
    for t, host, has_payload in visits:
        if has_payload:
            latest_payloads[host] = b"%d" % t
        else:
            expected[str(t)] = latest_payloads.get(host)
    rng.shuffle(records)
    assert {row.record_id: row.payload for row in resolve(spark, records)} == expected


def test_empty_input(spark):
    assert resolve(spark, []) == []
