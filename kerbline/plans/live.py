"""The two jobs that call the live registry API. See `service` for the required URLs.

They write registry tables to `out_dir`, so it can be used as the `data_dir` of other jobs.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.sql import literal
from kerbline.operators.outcomes import (
    ENVIRONMENT,
    ENVIRONMENTS,
    PRODUCTION,
    get_submission_outcomes,
)
from kerbline.plans.downloads import page_chain_walk
from kerbline.service import ServiceClient, Transport, send_http, service_url
from kerbline.sinks.outputs import JobOutput
from kerbline.sinks.write_service import log_in, submit
from kerbline.sources import read_service
from kerbline.sources.documents import read_document_files
from kerbline.sources.tables import read_table

log = logging.getLogger(__name__)

DRY_RUN_HEADER = "spark.kerbline.dryRunHeader"
USERNAME = "KERBLINE_USERNAME"
PASSWORD = "KERBLINE_PASSWORD"


def live_registry_download(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    environment: str = PRODUCTION,
    segment_requests: tuple[str, ...] = (),
    client: str = "kerbline",
    connections: int = 4,
    pause_seconds: float = 5.0,
    pages_per_leg: int = read_service.DEFAULT_PAGES_PER_ROUND,
    transport: Transport = send_http,
) -> DataFrame:
    """Download object pages and catalogue types for the saved requests, plus segment pages.

    `segment_requests` are query strings, one per network download. Every response is logged,
    including failed attempts. Returns `page_chain_walk` over the logs, where 'missing' marks a
    download that was abandoned after three attempts.
    """
    if environment not in ENVIRONMENTS:
        log.warning("Unknown environment %r, reading from %s", environment, PRODUCTION)
        environment = PRODUCTION
    url = service_url(spark, "read", environment)
    service = ServiceClient(url, client, connections, transport, pause_seconds)
    requests = read_table(spark, data_dir, "extract_requests")
    output = JobOutput(
        out_dir,
        "live_registry_download",
        [requests],
        url=url,
        segments=segment_requests,
    )

    def fetch_paths(name: str, paths: list[str]) -> DataFrame:
        rows = [
            (download_id, 0, f"{url}/{path}") for download_id, path in enumerate(paths)
        ]
        start_urls = spark.createDataFrame(
            rows, "download_id long, type_id long, request_url string"
        )
        return read_service.fetch_pages(
            start_urls, service, output, name, pages_per_leg
        ).drop("type_id")

    start_urls = read_service.build_start_urls(requests, service)
    segment_paths = [
        f"{read_service.SEGMENTS_PATH}?{request}" for request in segment_requests
    ]
    tables = {
        "catalogue_versions": fetch_paths(
            "version", [read_service.VERSION_PATH]
        ).selectExpr("page_id AS lookup_id", "fetched_at", "status", "body"),
        "catalogue_types": read_service.fetch_catalogue(requests, service, output),
        "object_pages": read_service.fetch_pages(
            start_urls, service, output, "objects", pages_per_leg
        ),
        "segment_pages": fetch_paths("segments", segment_paths),
    }
    for name, df in tables.items():
        output.table(f"{name}.parquet", df)
    return page_chain_walk(spark, output.folder)


def live_changeset_submit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    environment: str = "test",
    dryrun: bool = True,
    documents: str | None = None,
    client: str = "kerbline",
    connections: int = 4,
    transport: Transport = send_http,
) -> DataFrame:
    """Log in, then validate, register and start change sets; return the outcome of each.

    Submits the `submissions` rows for this environment, or the files in the `documents` directory.
    The registry is not modified unless `dryrun` is false. Credentials are read from
    KERBLINE_USERNAME and KERBLINE_PASSWORD. Pass an `out_dir` so that a rerun skips completed
    stages.
    """
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"Unknown environment {environment!r}; choose from {ENVIRONMENTS}"
        )
    service = ServiceClient(
        service_url(spark, "write", environment), client, connections, transport
    )
    if not (dry_run_header := spark.conf.get(DRY_RUN_HEADER, None)):
        raise ValueError(
            f"Set {DRY_RUN_HEADER} to the header by which the service knows dry runs"
        )

    if documents:
        source = spark.read.text(documents, recursiveFileLookup=True)
        selected = (
            read_document_files(spark, documents)
            .distinct()
            .selectExpr("*", "false AS dryrun")
        )
    else:
        source = read_table(spark, data_dir, "submissions")
        selected = source.filter(f"{ENVIRONMENT} = {literal(environment)}")
    submissions = selected.selectExpr(
        "request_id", f"dryrun OR {dryrun} AS dryrun", "document"
    )
    output = JobOutput(
        out_dir, "live_changeset_submit", [source], url=service.url, dryrun=dryrun
    )

    token = log_in(service, os.environ[USERNAME], os.environ[PASSWORD])
    responses = submit(submissions, service, token, dry_run_header, output)
    return get_submission_outcomes(
        submissions.drop("document"),
        output.table("submit_responses.parquet", responses),
    )
