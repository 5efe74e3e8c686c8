"""Parse WARC records and resolve server-not-modified revisits.

These revisits have no payload. The payload comes from the latest earlier full response for the
same URL, provided their validators match, and the stored headers are updated with the revisit's
headers (WARC 1.1, section 6.7.3; RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql, let
from kerbline.llm.frames import discard, materialize
from kerbline.llm.urls import canonicalize_url
from kerbline.operators.frames import first_per_key, with_column_evaluated_once
from kerbline.operators.ordered import last_non_null_before, scan, split_hint
from kerbline.operators.skew import skew_safe_join

# Connection-specific headers, which are never part of a stored response.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# These headers describe the stored payload, so a revisit must not override them.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_IS_FULL_RESPONSE = (
    "warc_type = 'response' AND status = 200 AND NOT is_partial AND payload IS NOT NULL"
)
_IS_NOT_MODIFIED = "warc_type = 'revisit' AND endswith(profile, '/server-not-modified')"
_PAYLOAD_KEY = "unhex(left(sha2(payload, 256), 32))"
_BLANK_LINE = r"'\r\n\r\n'"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary `record` column, which holds one uncompressed WARC record per row.

    Returns `record_id`, `warc_type`, `target_uri`, `warc_date`, `profile`, `payload_digest`,
    `is_partial` (truncated, segmented or shorter than its declared length), and the HTTP message's
    `status`, `headers` (ordered name-value pairs) and `payload`. Each input row yields one output
    row; fields missing from a null or malformed record are null. Other columns are ignored.
    """
    # Decode as Latin-1 so that character offsets equal byte offsets.
    df = with_column_evaluated_once(
        raw_df.select("record"), "chars", "decode(record, 'ISO-8859-1')"
    )
    df = with_column_evaluated_once(
        df, "block", f"nullif(instr(chars, {_BLANK_LINE}), 0) + 4"
    )
    df = with_column_evaluated_once(
        df, "warc", _parse_headers("substr(record, 1, block - 5)")
    )
    df = with_column_evaluated_once(
        df, "size", f"try_cast({header('warc', 'content-length')} AS int)"
    )
    df = with_column_evaluated_once(
        df, "stop", "int(least(bigint(block) + size, length(record) + 1))"
    )
    body_start = f"nullif(locate({_BLANK_LINE}, chars, block), 0) + 4"
    df = with_column_evaluated_once(df, "body", f"least({body_start}, stop)")
    df = with_column_evaluated_once(df, "http", "substr(record, block, body - block)")
    partial_markers = ", ".join(
        header("warc", name) for name in ("warc-truncated", "warc-segment-number")
    )
    return df.selectExpr(
        f"{header('warc', 'warc-record-id')} AS record_id",
        f"lower({header('warc', 'warc-type')}) AS warc_type",
        f"{header('warc', 'warc-target-uri')} AS target_uri",
        f"try_to_timestamp({header('warc', 'warc-date')}) AS warc_date",
        f"{header('warc', 'warc-profile')} AS profile",
        f"{header('warc', 'warc-payload-digest')} AS payload_digest",
        f"coalesce({partial_markers}) IS NOT NULL OR (stop - block = size) IS NOT TRUE AS is_partial",
        r"try_cast(regexp_extract(string(http), r'^HTTP/\S+ (\d{3})', 1) AS int) AS status",
        f"{_parse_headers('http')} AS headers",
        "IF(block IS NULL, NULL, substr(record, body, stop - body)) AS payload",
    )


def _parse_headers(header_block: Sql) -> Sql:
    """Parse a header block into (name, value) structs, unfolding continuation lines."""
    unfolded = (
        rf"regexp_replace(make_valid_utf8(string({header_block})), r'\r\n[ \t]+', ' ')"
    )
    lines = rf"regexp_extract_all({unfolded}, r'\r\n([^:\s]+:[^\r\n]*)', 1)"
    value = r"btrim(substr(line, instr(line, ':') + 1), ' \t')"
    return f"transform({lines}, line -> struct(substring_index(line, ':', 1) name, {value} value))"


def header(headers: Sql, name: str) -> Sql:
    """Return the value of the first header matching `name`, which must be lowercase."""
    return f"get(filter({headers}, f -> lower(f.name) = '{name}'), 0).value"


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which has the `parse_records` schema.

    The columns are `record_id`, `target_uri`, `url` (canonical), `warc_date`, `outcome`, and the
    `response_id` and `response_date` of the latest strictly earlier full response. A full response
    has status 200 and a complete payload. If the outcome is `resolved`, then `status`, `headers`
    and `payload` describe the page at revisit time; otherwise they are null, and the outcome is

    - `invalid` if the revisit has no URL or no date;
    - `no_response` if no full response precedes it;
    - `mismatch` if the payload digests differ, the ETags differ or, when ETags can't be compared,
      the Last-Modified dates differ; a weak stored ETag doesn't match a strong one;
    - `unverifiable` if the revisit has validators, but the response has none of the same kind.

    Responses with the same timestamp are tie-broken by highest `record_id`. Duplicate responses
    count once, while duplicate revisits are preserved. Responses without a URL or date, other
    record types and other columns are ignored, and empty input returns no rows. Payloads are kept
    out of the as-of join, which handles skew by splitting heavily captured URLs across tasks.
    """
    relevant_records = records.filter(f"{_IS_FULL_RESPONSE} OR {_IS_NOT_MODIFIED}")
    captures = materialize(
        relevant_records.selectExpr(
            "record_id",
            "target_uri",
            f"{canonicalize_url('target_uri')} AS url",
            "warc_date",
            "warc_type = 'response' AS is_response",
            "filter(coalesce(headers, array()), f -> f.name IS NOT NULL) AS headers",
            f"{header('headers', 'etag')} AS etag",
            f"{header('headers', 'last-modified')} AS modified",
            "lower(payload_digest) AS digest",
            f"IF(warc_type = 'response', {_PAYLOAD_KEY}, NULL) AS payload_key",
        )
    )
    response = (
        "struct(record_id, warc_date, headers, etag, modified, digest, payload_key)"
    )
    timeline = scan(
        captures.rows,
        ["url"],
        ["warc_date", "is_response", "record_id", "payload_key", "xxhash64(headers)"],
        split_hint(captures),
        stored=last_non_null_before(
            f"IF(is_response AND url || warc_date IS NOT NULL, {response}, NULL)"
        ),
    )
    classified = timeline.filter("NOT is_response").selectExpr(
        "*", f"{_revisit_outcome()} AS outcome"
    )
    revisits = materialize(
        classified.selectExpr(
            "record_id",
            "target_uri",
            "url",
            "warc_date",
            "outcome",
            "stored.record_id AS response_id",
            "stored.warc_date AS response_date",
            "IF(outcome = 'resolved', 200, NULL) AS status",
            f"IF(outcome = 'resolved', {_merge_headers('stored.headers', 'headers')}, NULL) AS headers",
            "IF(outcome = 'resolved', stored.payload_key, NULL) AS payload_key",
        )
    ).rows
    discard(captures)
    return _join_payloads(revisits, records)


def _revisit_outcome() -> Sql:
    same_algorithm = "split_part(digest, ':', 1) = split_part(stored.digest, ':', 1)"
    digest_matches = f"IF({same_algorithm}, digest = stored.digest, NULL)"
    etag_matches = "etag IN (stored.etag, 'W/' || stored.etag)"
    validators_match = (
        f"coalesce({etag_matches}, modified = stored.modified, {digest_matches})"
    )
    return f"""CASE
        WHEN url IS NULL OR warc_date IS NULL THEN 'invalid'
        WHEN stored IS NULL THEN 'no_response'
        WHEN NOT {digest_matches} OR NOT {validators_match} THEN 'mismatch'
        WHEN {validators_match} OR coalesce(etag, modified) IS NULL THEN 'resolved'
        ELSE 'unverifiable' END"""


def _drop_hop_by_hop_headers(headers: Sql) -> Sql:
    """Remove hop-by-hop headers, including any listed in the `Connection` header."""
    connection_options = (
        f"array_join(filter({headers}, c -> lower(c.name) = 'connection').value, ',')"
    )
    is_connection_option = rf"array_contains(split(lower({connection_options}), r'\s*,\s*'), lower(f.name))"
    return f"filter({headers}, f -> lower(f.name) NOT IN {HOP_BY_HOP_HEADERS} AND NOT {is_connection_option})"


def _merge_headers(stored_headers: Sql, revisit_headers: Sql) -> Sql:
    """Upsert the revisit's non-payload headers by name, dropping hop-by-hop ones from both sides."""
    updates = f"filter({_drop_hop_by_hop_headers(revisit_headers)}, u -> lower(u.name) NOT IN {PAYLOAD_HEADERS})"
    is_not_replaced = "s -> NOT exists(new, n -> lower(n.name) = lower(s.name))"
    return let(
        "new",
        updates,
        f"filter({_drop_hop_by_hop_headers(stored_headers)}, {is_not_replaced}) || new",
    )


def _join_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    resolved = revisits.filter("payload_key IS NOT NULL")
    payloads = records.filter(_IS_FULL_RESPONSE).selectExpr(
        f"{_PAYLOAD_KEY} AS payload_key", "payload"
    )
    referenced_payloads = first_per_key(payloads, ["payload_key"], "payload_key").join(
        resolved.select("payload_key").distinct(), "payload_key", "left_semi"
    )
    unresolved = revisits.filter("payload_key IS NULL")
    with_payloads = skew_safe_join(resolved, referenced_payloads, ["payload_key"])
    return with_payloads.unionByName(unresolved, allowMissingColumns=True).drop(
        "payload_key"
    )
