"""Download data from the registry's read service into response logs.

Each download is sequential, since every page links to the next; separate downloads run in parallel.
They advance in rounds (legs) of a bounded number of pages, and each round is committed before the
next begins. An executor failure or a stopped job therefore loses at most one round.
"""

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame

from kerbline.functions.json_text import parse_json
from kerbline.functions.sql import literal
from kerbline.operators.frames import summarise
from kerbline.schemas import CATALOGUE_ENTRY, TABLES, struct_type
from kerbline.service import HTTP_OK, ServiceClient
from kerbline.sinks.outputs import JobOutput

# Endpoint paths of the read service.
OBJECTS_PATH = "vegobjekter"
SEGMENTS_PATH = "vegnett/api/v4/veglenkesekvenser/segmentert"
TYPES_PATH = "datakatalog/api/v1/vegobjekttyper"
VERSION_PATH = "datakatalog/api/v1/versjon"

DEFAULT_PAGES_PER_ROUND = 200

_RESPONSE_SCHEMA = (
    "download_id long, type_id long, request_url string, micros long, status int, body string,"
    " onward string"
)
_CATALOGUE_PARTS = "array('egenskapstyper', 'relasjonstyper')"


def fetch_pages(
    start_urls_df: DataFrame,
    client: ServiceClient,
    output: JobOutput,
    name: str,
    pages_per_leg: int = 1,
) -> DataFrame:
    """Fetch all pages for each (download_id, type_id, request_url) and return the response log."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for download_id, type_id, url in batch.itertuples(index=False):
                for response, resume_url in client.follow(url, pages_per_leg):
                    yield pd.DataFrame([(download_id, type_id, *response, resume_url)])

    pending_df = start_urls_df.select("download_id", "type_id", "request_url")
    paths = []
    for round_no in count():
        responses_df = pending_df.repartition(client.connections).mapInPandas(
            fetch_partition, _RESPONSE_SCHEMA
        )
        numbered_df = responses_df.selectExpr(
            "*",
            f"shiftleft({round_no}L, 48) + monotonically_increasing_id() AS page_id",
            "timestamp_micros(micros) AS fetched_at",
        )
        written_df = output.table(f"legs/{name}/{round_no}", numbered_df)
        paths.append(output.path(f"legs/{name}/{round_no}"))
        log_df = output.spark.read.schema(written_df.schema).parquet(*paths)
        pending_df = (
            written_df.where("onward IS NOT NULL")
            .selectExpr("download_id", "type_id", "onward AS request_url")
            .join(log_df, ["download_id", "type_id", "request_url"], "left_anti")
        )
        if pending_df.isEmpty():
            return log_df.select(*TABLES["object_pages"])


def build_start_urls(requests_df: DataFrame, client: ServiceClient) -> DataFrame:
    """Build the first page URL for each saved request."""
    prefix = literal(f"{client.url}/{OBJECTS_PATH}/")
    url_expr = f"concat({prefix}, type_id, '?', coalesce(query_string, ''))"
    return requests_df.selectExpr(
        "extract_id AS download_id", "type_id", f"{url_expr} AS request_url"
    )


def fetch_catalogue(
    types_df: DataFrame, client: ServiceClient, output: JobOutput
) -> DataFrame:
    """Fetch the catalogue entry for each type_id.

    Only types whose attributes and relations were both retrieved are returned. The others are
    quarantined in `types_without_catalogue`.
    """
    url_expr = (
        f"concat({literal(f'{client.url}/{TYPES_PATH}/')}, type_id, '?inkluder=', part)"
    )
    start_urls_df = (
        types_df.select("type_id")
        .distinct()
        .selectExpr("type_id", f"explode({_CATALOGUE_PARTS}) AS part")
        .selectExpr("type_id AS download_id", "type_id", f"{url_expr} AS request_url")
    )
    responses_df = fetch_pages(start_urls_df, client, output, "catalogue").where(
        f"status = {HTTP_OK}"
    )
    parts_df = responses_df.selectExpr(
        "type_id", f"{parse_json('body', struct_type(CATALOGUE_ENTRY))} AS part"
    )
    field_aggs = {name: f"first(part.{name}, true)" for name in CATALOGUE_ENTRY}
    entries_df = summarise(parts_df, ["type_id"], n_parts="count(part)", **field_aggs)
    complete_df = entries_df.where(f"n_parts = size({_CATALOGUE_PARTS})").drop(
        "n_parts"
    )
    missing_df = types_df.select("type_id").subtract(complete_df.select("type_id"))
    output.set_aside("types_without_catalogue", missing_df)
    return complete_df
