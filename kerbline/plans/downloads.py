"""Jobs that inspect and export landed pages and check downloads for errors and completeness."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.lists import lookup_first
from kerbline.functions.roads import is_drivable
from kerbline.functions.sql import Sql, literal, literals
from kerbline.operators import downloads
from kerbline.operators.downloads import DOWNLOAD_KEYS
from kerbline.operators.field_paths import count_field_paths, extract_field_values
from kerbline.operators.frames import first_per_key, summarise, union
from kerbline.operators.ordered import split_hint
from kerbline.operators.skew import has_large_group, skew_safe_join
from kerbline.schemas import OBJECT
from kerbline.scratch import stage
from kerbline.session import rows_per_task
from kerbline.sinks.formats import TEXT_FORMATS, resolve_format
from kerbline.sinks.outputs import JobOutput
from kerbline.sinks.table_files import write_table_files
from kerbline.sources.pages import (
    PAGE_ERROR,
    elements,
    parse_pages,
    parse_responses,
    read_responses,
    tag_value_types,
)
from kerbline.sources.table_files import read_table_files, with_headers
from kerbline.sources.tables import read_table


def _read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table).selectExpr(f"'{source}' AS source", "*")
        for source, table in (
            ("objects", "object_pages"),
            ("segments", "segment_pages"),
        )
    ]


def _extract_response_metadata(logs: list[DataFrame], *extra: Sql) -> DataFrame:
    """Parse the responses and drop their bodies so that later steps only shuffle metadata."""
    return parse_responses(union(logs), {}).selectExpr(
        "* EXCEPT (type_id, fetched_at, body, elements)", *extra
    )


def page_objects_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keep_terminal: bool = True,
    page_files: str | None = None,
) -> DataFrame:
    """Explode landed pages into the `objects` table, with one row per object received.

    Reads the response log, or the `page_files` directory if given. Returns an index of the table;
    `terminal` flags the objects that a client following the pagination links would have missed.
    """
    responses = read_responses(spark, data_dir, "object_pages", page_files)
    output = JobOutput(
        out_dir, "page_objects_scan", [responses], keep_terminal=keep_terminal
    )
    page_columns = ("page_id", "download_id", "type_id", "fetched_at", "terminal")
    objects = elements(
        parse_pages(responses, OBJECT), *page_columns, keep_terminal=keep_terminal
    )
    return output.table("objects", objects).selectExpr(
        "page_id",
        "pos",
        "download_id",
        "coalesce(type_id, metadata.type.id) AS type_id",
        "id AS object_id",
        "metadata.versjon",
        "metadata.sist_modifisert",
        "coalesce(array_size(egenskaper.id), 0) AS n_attributes",
        "terminal",
    )


def response_triage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each response and write failed and malformed ones to `quarantine`.

    `verdict` is the first match among http_error, malformed, refetch (the URL was already
    fetched), empty, miscount (the reported count is wrong), terminal and ok.
    """
    logs = _read_logs(spark, data_dir)
    output = JobOutput(out_dir, "response_triage", logs)
    responses = stage(
        _extract_response_metadata(logs, "IF(readable, NULL, body) AS body").distinct()
    ).rows
    id_columns = ("source", "page_id", "download_id")
    unreadable = responses.filter("NOT readable").selectExpr(
        *id_columns, "request_url", "status", "body", f"{PAGE_ERROR} AS verdict"
    )
    output.set_aside("quarantine", unreadable)
    return downloads.classify_responses(responses).selectExpr(
        *id_columns, "verdict", "IF(readable, n_elements, NULL) AS n_elements"
    )


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of pages and reported element counts for each download."""
    logs = _read_logs(spark, data_dir)
    return downloads.compute_progress(
        _extract_response_metadata(logs),
        has_large_group(union(logs), downloads.DOWNLOAD_KEYS),
    )


def download_resume_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the URLs missing from incomplete downloads and write them to `fetch_again`."""
    logs = _read_logs(spark, data_dir)
    output = JobOutput(out_dir, "download_resume_points", logs)
    responses = stage(_extract_response_metadata(logs).distinct()).rows
    return output.table("fetch_again", downloads.find_missing_pages(responses))


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each download's pagination, reporting what a client keeps and where and why it stops.

    Pagination stops at a URL that was already visited (loop), has no landed page (missing),
    returned no elements (empty) or has no next link (terminal).
    """
    responses = stage(_extract_response_metadata(_read_logs(spark, data_dir)))
    return downloads.follow_pagination(responses.rows, split_hint(responses))


def page_field_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all dotted field paths per object type, to find fields missing from the schemas."""
    pages = parse_pages(
        tag_value_types(read_table(spark, data_dir, "object_pages")), "string"
    )
    non_empty_pages = pages.filter("returnert > 0")
    return count_field_paths(
        non_empty_pages.selectExpr("type_id", "explode(elements) AS element")
    )


def download_files_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sources: tuple[str, ...] = ("objects", "segments"),
    download_ids: tuple[int, ...] = (),
    file_name: str = "{source}_{download_id}",
    file_format: str = "csv",
) -> DataFrame:
    """Export each landed download (all by default) as one file, with no row or column limit.

    Writes one csv or txt file per download to `files`, named using the `file_name` pattern. Each
    file contains the records from the pages retained during pagination, in pagination order,
    excluding non-drivable segments. Columns are dotted paths ordered by first appearance, with a
    record's top-level fields before its nested ones. `incomplete` lists the downloads that retain
    no pages or stop at a missing page.

    Reads the files back and returns each row's file header, ID, geometry and non-empty cell count.
    """
    if (extension := resolve_format(file_format)) not in TEXT_FORMATS:
        raise ValueError(f"A download is delivered as {' or '.join(TEXT_FORMATS)}")
    if not re.fullmatch(r"[^_./:][^/:]*", file_name):
        raise ValueError(f"{file_name!r} is no name of a visible file")
    logs = _read_logs(spark, data_dir)
    run_params = {
        "sources": sources,
        "downloads": download_ids,
        "name": file_name,
        "format": extension,
    }
    output = JobOutput(out_dir, "download_files_export", logs, **run_params)
    responses = (
        union(logs)
        .filter(f"source IN ({literals(sources)})")
        .drop("type_id", "fetched_at")
    )
    if download_ids:
        responses = responses.filter(f"download_id IN ({literals(download_ids)})")
    pages = stage(parse_responses(tag_value_types(responses), "string").drop("body"))
    visited = stage(
        downloads.get_visited_pages(pages.rows.drop("elements"), split_hint(pages))
    ).rows

    pattern = literal(f"{file_name}.{extension}")
    name_expr = f"replace(replace({pattern}, '{{source}}', source), '{{download_id}}', download_id)"
    summary = downloads.summarise_pagination(visited).selectExpr(
        "*", f"{name_expr} AS file_name"
    )
    staged_summary = stage(summary, longest="nvl(max(elements_kept), 0)")
    outcomes = staged_summary.rows
    all_files_small = staged_summary.measures["longest"] < rows_per_task(spark)
    if has_large_group(outcomes, ["file_name"], limit=1):
        raise ValueError(f"{file_name!r} gives several downloads the same file")
    output.set_aside(
        "incomplete", outcomes.filter("NOT success OR stop_reason = 'missing'")
    )

    records = _extract_ordered_records(pages.rows, visited).selectExpr(
        "*", f"{name_expr} AS file_name"
    )
    headers = outcomes.join(_infer_headers(records), "file_name", "left")
    headers = headers.selectExpr("file_name", "nvl(header, array()) AS header")
    write_files = partial(
        write_table_files,
        headers,
        _get_delivered_records(records),
        file_format=extension,
    )
    output.publish("files", write_files)
    rows = read_table_files(spark, output.path("files"), extension, all_files_small)
    return _summarise_files(rows, outcomes, all_files_small)


def _extract_ordered_records(pages: DataFrame, visited: DataFrame) -> DataFrame:
    """Extract the `fields` of records on retained pages, with a `row_key` in pagination order."""
    page_keys = ["source", "page_id"]
    retained_pages = visited.filter("page_id IS NOT NULL AND link IS NOT NULL")
    non_empty_pages = pages.filter("returnert > 0").select(*page_keys, "elements")
    unique_pages = first_per_key(non_empty_pages, page_keys, "page_id")
    exploded = retained_pages.join(unique_pages, page_keys).selectExpr(
        "*", "posexplode(elements) AS (pos, element)"
    )
    sort_key = "struct(nvl(depth, -1) AS depth, page_id, pos) AS row_key"
    return extract_field_values(
        exploded.selectExpr(*DOWNLOAD_KEYS, sort_key, "element")
    )


def _infer_headers(records: DataFrame) -> DataFrame:
    """Order each file's paths by first appearance, exploding only the first record per schema."""
    record_schemas = records.select(
        "file_name", "row_key", "fields.path", "fields.nested"
    )
    unique_schemas = summarise(
        record_schemas, ["file_name", "path", "nested"], row_key="min(row_key)"
    )
    fields = unique_schemas.selectExpr(
        "file_name", "row_key", "posexplode(arrays_zip(path, nested))"
    )
    first_occurrence = "min(struct(row_key, col.nested, pos))"
    sorted_paths = "sort_array(collect_list(struct(first, path))).path"
    paths = summarise(fields, ["file_name", "col.path"], first=first_occurrence)
    return summarise(paths, ["file_name"], header=sorted_paths)


def _get_delivered_records(records: DataFrame) -> DataFrame:
    phase, number = (
        lookup_first(
            "fields.path", f"'vegsystemreferanse.vegsystem.{name}'", "fields.value"
        )
        for name in ("fase", "nummer")
    )
    road_expr = (
        f"struct({phase} AS fase, try_cast({number} AS DOUBLE) AS nummer) AS road"
    )
    filtered = records.selectExpr("*", road_expr).filter(
        f"source != 'segments' OR {is_drivable('road')}"
    )
    return filtered.selectExpr("*", "arrays_zip(fields.path, fields.value) AS record")


def _summarise_files(
    rows: DataFrame, outcomes: DataFrame, all_files_small: bool
) -> DataFrame:
    def get_cell(path: Sql) -> Sql:
        return f"nullif({lookup_first('header', path, 'cells')}, '')"

    name_expr = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name"
    file_rows = with_headers(
        rows.selectExpr(name_expr, "row_no", "cells"), "file_name", all_files_small
    )
    record_id = get_cell("IF(source = 'segments', 'segment_id', 'id')")
    return skew_safe_join(
        file_rows, outcomes.select("file_name", "source"), ["file_name"]
    ).selectExpr(
        "file_name",
        "row_no",
        "header",
        f"try_cast({record_id} AS BIGINT) AS record_id",
        f"{get_cell(literal('geometri.wkt'))} AS wkt",
        "size(array_remove(cells, '')) AS n_filled",
    )
