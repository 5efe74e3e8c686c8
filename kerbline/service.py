"""HTTP client for calling the registry's services from Spark tasks.

Service URLs are read from the session config: `spark.kerbline.readUrl.<environment>` or
`spark.kerbline.writeUrl.<environment>`.
"""

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, urlsplit

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
# Status recorded when no response was received or the request was not sent.
NO_RESPONSE = 0
MAX_ATTEMPTS = 3
TIMEOUT_SECONDS = 120

# Takes (method, url, headers, body) and returns the response status and body.
Transport = Callable[[str, str, dict[str, str], str | None], tuple[int, str]]


class ServiceResponse(NamedTuple):
    """An HTTP response and its timestamp, in microseconds since the Unix epoch."""

    request_url: str
    micros: int
    status: int
    body: str


def send_http(
    method: str, url: str, headers: dict[str, str], body: str | None
) -> tuple[int, str]:
    """Send a request with urllib. Headers may contain a token, so redirects don't forward them."""
    encoded_url = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    payload = None if body is None else body.encode()
    request = urllib.request.Request(encoded_url, payload, method=method)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def service_url(spark: SparkSession, service_type: str, environment: str) -> str:
    """Return the base URL of the 'read' or 'write' service for an environment."""
    config_key = f"spark.kerbline.{service_type}Url.{environment}"
    if not (url := spark.conf.get(config_key, None)):
        raise ValueError(
            f"Set {config_key} to the address of the registry's {service_type} service"
        )
    return url.rstrip("/")


@dataclass(frozen=True)
class ServiceClient:
    """Client for one service, used by `connections` concurrent tasks with one request each."""

    url: str
    client: str
    connections: int
    transport: Transport = send_http
    pause_seconds: float = 5.0

    def call(
        self,
        method: str,
        url: str,
        headers: dict[str, str] | None = None,
        body: str | None = None,
    ) -> ServiceResponse:
        """Send one request. URLs can come from responses, so only same-origin URLs are allowed."""
        if urlsplit(url)[:2] != urlsplit(self.url)[:2]:
            status = NO_RESPONSE
            text = f"Not sent: the link leads away from {self.url}"
        else:
            try:
                all_headers = {"X-Client": self.client, **(headers or {})}
                status, text = self.transport(method, url, all_headers, body)
            except (OSError, http.client.HTTPException) as error:
                status, text = NO_RESPONSE, repr(error)
        return ServiceResponse(url, time.time_ns() // 1000, status, text)

    def follow(
        self, url: str, max_pages: int
    ) -> Iterator[tuple[ServiceResponse, str | None]]:
        """Follow pagination links from `url`, trying each page up to `MAX_ATTEMPTS` times.

        Yields `(response, resume_url)` for every attempt. `resume_url` is set only on the last
        response, and only if more pages remain after `max_pages`.
        """
        visited_urls = set()
        while url and len(visited_urls) < max_pages:
            visited_urls.add(url)
            for attempt in range(MAX_ATTEMPTS):
                time.sleep(self.pause_seconds if attempt else 0)
                response = self.call("GET", url)
                page = _parse_json_object(response)
                next_url = _next_page_url(page or {})
                next_url = None if next_url in visited_urls else next_url
                yield response, next_url if len(visited_urls) == max_pages else None
                if page is not None:
                    break
            url = next_url


def _parse_json_object(response: ServiceResponse) -> dict | None:
    try:
        payload = json.loads(response.body) if response.status == HTTP_OK else None
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def _next_page_url(page: dict) -> str | None:
    metadata = page.get("metadata") or {}
    has_results = (metadata.get("returnert") or 0) > 0
    return ((metadata.get("neste") or {}).get("href") or None) if has_results else None
