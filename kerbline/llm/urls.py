"""Spark SQL expressions that canonicalize URLs for web archive lookups."""

from kerbline.functions.sql import Sql, let

# Captures the scheme, host (without credentials), port, path and query of an HTTP(S) URL.
_HTTP_URL_PATTERN = r"(?is)^(https?)://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
# Query parameters used only for campaign and click tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
# Percent-encodings of the RFC 3986 unreserved characters: letters, digits and -._~
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(2[de]|3\d|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def canonicalize_url(url: Sql) -> Sql:
    """Reduce an HTTP or HTTPS URL to its canonical host, path and query.

    Removes the scheme, credentials, `www.`, default port, fragment and tracking parameters.
    Lowercases the host, normalizes percent-encoding and dot segments, and sorts query parameters
    by name. Any other text is only trimmed; null or blank input returns null.
    """
    trimmed = rf"nullif(regexp_replace({url}, r'^[\s<]+|[\s>]+$', ''), '')"
    return let(
        "bare",
        trimmed,
        f"IF(bare RLIKE r'{_HTTP_URL_PATTERN}', {_normalize_http_url('bare')}, bare)",
    )


def _normalize_http_url(url: Sql) -> Sql:
    scheme, host, port, path, query = (
        f"regexp_extract({url}, r'{_HTTP_URL_PATTERN}', {group})"
        for group in range(1, 6)
    )
    default_port = f"IF(lower({scheme}) = 'http', '80', '443')"
    return (
        rf"concat(regexp_replace(lower({host}), r'^www\.|\.$', ''), "
        f"IF({port} IN ('', {default_port}), '', ':' || {port}), "
        f"{_remove_dot_segments(_normalize_percent_encoding(path))}, {_sort_query_params(_normalize_percent_encoding(query))})"
    )


def _normalize_percent_encoding(text: Sql) -> Sql:
    normalized_part = (
        "CASE WHEN i = 0 THEN part "
        f"WHEN part RLIKE r'{_UNRESERVED_ESCAPE_PATTERN}' THEN string(unhex(left(part, 2))) || substr(part, 3) "
        r"WHEN part RLIKE r'^\p{XDigit}{2}' THEN '%' || upper(left(part, 2)) || substr(part, 3) "
        "ELSE '%' || part END"
    )
    return (
        f"array_join(transform(split({text}, '%'), (part, i) -> {normalized_part}), '')"
    )


def _remove_dot_segments(path: Sql) -> Sql:
    segments = rf"split(substr(regexp_replace({path}, r'(/\.\.?)$', '$1/'), 2), '/')"
    merge_expr = (
        "CASE segment WHEN '.' THEN kept "
        "WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0)) "
        "ELSE array_append(kept, segment) END"
    )
    resolved_segments = f"aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> {merge_expr})"
    return f"'/' || array_join({resolved_segments}, '/')"


def _sort_query_params(query: Sql) -> Sql:
    """Drop empty and tracking parameters and sort the rest by name.

    The sort is stable because servers may depend on the order of repeated parameters.
    """
    params = f"filter(split({query}, '&'), p -> p != '' AND p NOT RLIKE r'{_TRACKING_PARAM_PATTERN}')"
    keyed_params = f"transform({params}, (p, i) -> struct(split_part(p, '=', 1) AS name, i, p AS text))"
    return f"coalesce('?' || nullif(array_join(sort_array({keyed_params}).text, '&'), ''), '')"
