"""Read and parse the raw responses of paginated downloads.

A *response* is one logged HTTP response. It is *readable* if its status is 200 and its body is a
well-formed JSON object. The *page* for a download and URL is its first readable response. A page
is *terminal* if it does not link to a further page.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.json_text import (
    mark_json_types,
    parse_json_exactly,
    parse_json_object,
)
from kerbline.operators.frames import (
    first_per_key,
    repartition_small_input,
    with_column_evaluated_once,
)
from kerbline.schemas import PAGE_METADATA, Fields, struct_type
from kerbline.service import HTTP_OK
from kerbline.sources.tables import read_table

LATEST_ELEMENT_ORDER = "fetched_at DESC, page_id DESC, pos DESC"
PAGE_ERROR = f"CASE WHEN status != {HTTP_OK} THEN 'http_error' WHEN NOT readable THEN 'malformed' END"


def read_page_files(
    spark: SparkSession, folder: str, type_id: int | None = None
) -> DataFrame:
    """Read a folder of page files as responses. Each subfolder counts as one download."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS page_id",
        "xxhash64(regexp_replace(_metadata.file_path, '/[^/]*$', '')) AS download_id",
        f"bigint({'NULL' if type_id is None else int(type_id)}) AS type_id",
        "_metadata.file_path AS request_url",
        "_metadata.file_modification_time AS fetched_at",
        f"{HTTP_OK} AS status",
        "value AS body",
    )


def read_responses(
    spark: SparkSession,
    data_dir: str,
    log_table: str,
    pages_dir: str | None,
    type_id: int | None = None,
) -> DataFrame:
    """Read responses from `pages_dir` if it is given, otherwise from `log_table`."""
    if pages_dir:
        return read_page_files(spark, pages_dir, type_id)
    return read_table(spark, data_dir, log_table)


def parse_responses(responses_df: DataFrame, element_schema: Fields | str) -> DataFrame:
    """Parse response bodies, adding readable, returnert, next_url, terminal, n_elements and elements.

    Only the fields in `element_schema` are materialized; the others are validated and skipped.
    Supports streaming DataFrames.
    """
    parser = parse_json_object
    if isinstance(element_schema, dict):
        if "verdi" in element_schema.get("egenskaper", ""):
            parser = parse_json_exactly
        element_schema = struct_type(element_schema)
    schema = struct_type(
        {"objekter": f"array<{element_schema}>", "metadata": PAGE_METADATA}
    )
    page_expr = f"IF(status = {HTTP_OK}, {parser('body', schema)}, NULL)"
    return with_column_evaluated_once(
        repartition_small_input(responses_df), "_page", page_expr
    ).selectExpr(
        *responses_df.columns,
        "_page IS NOT NULL AS readable",
        "coalesce(_page.metadata.returnert, 0) AS returnert",
        "nullif(_page.metadata.neste.href, '') AS next_url",
        "coalesce(_page.metadata.neste.href, '') IN ('', request_url) AS terminal",
        "coalesce(array_size(_page.objekter), 0) AS n_elements",
        "_page.objekter AS elements",
    )


def tag_value_types(responses_df: DataFrame) -> DataFrame:
    """Tag JSON value types so that elements parsed as 'string' work with `extract_field_values`."""
    return responses_df.selectExpr(
        "* EXCEPT (body)", f"{mark_json_types('body')} AS body"
    )


def parse_pages(responses_df: DataFrame, element_schema: Fields | str) -> DataFrame:
    """Parse responses and deduplicate them to one page per download and URL.

    A URL whose requests all failed keeps one row, which isn't `readable` and has no elements.
    """
    parsed_df = parse_responses(responses_df, element_schema).drop("body")
    return first_per_key(
        parsed_df, ["download_id", "request_url"], "readable DESC, page_id"
    )


def elements(
    pages_df: DataFrame, *page_columns: str, keep_terminal: bool = True
) -> DataFrame:
    """Explode pages with `returnert > 0` into one row per element: `page_columns`, pos and fields.

    A client that paginates sequentially stops at a terminal page without consuming it;
    `keep_terminal=False` reproduces that behavior.
    """
    non_empty_df = pages_df.filter(
        "returnert > 0" if keep_terminal else "returnert > 0 AND NOT terminal"
    )
    return (
        non_empty_df.selectExpr(
            *page_columns, "posexplode_outer(elements) AS (pos, _element)"
        )
        .filter("_element IS NOT NULL")
        .selectExpr(*page_columns, "pos", "_element.*")
    )
