"""Jobs that export objects and road segments from stored tables or landed pages as flat tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.lists import lookup_first
from kerbline.functions.roads import is_drivable
from kerbline.functions.sql import Sql, literal
from kerbline.object_types import NOTE_ATTRIBUTE
from kerbline.operators.field_paths import extract_field_values
from kerbline.operators.flatten import flatten, normalize_column_names
from kerbline.operators.frames import union
from kerbline.operators.requests import segment_condition
from kerbline.operators.segments import ROAD_CATEGORY, ROAD_NUMBER, deduplicate_segments
from kerbline.schemas import SEGMENT
from kerbline.scratch import stage
from kerbline.sinks.exports import publish_download, publish_export
from kerbline.sinks.formats import serialize_nested_columns, read_export, resolve_format
from kerbline.sinks.outputs import JobOutput
from kerbline.sinks.sparse_tables import (
    MAX_COLUMNS,
    build_column_manifest,
    build_sparse_tables,
)
from kerbline.sinks.table_files import TableSet, publish_tables, write_tables
from kerbline.sources.pages import (
    elements,
    parse_pages,
    read_responses,
    tag_value_types,
)
from kerbline.sources.tables import read_table

log = logging.getLogger(__name__)


def flat_objects_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_format: str = "csv",
    single_file: bool = False,
) -> DataFrame:
    """Export every object row without pivoting, using dotted column names and JSON for arrays."""
    objects = read_table(spark, data_dir, "road_objects")
    flattened = flatten(objects)
    output = JobOutput(out_dir, "flat_objects_export", [objects])
    publish_export(output, "objects", flattened, file_format, single_file)
    return normalize_column_names(serialize_nested_columns(flattened)).drop(
        "fetched_at", "type_id"
    )


def page_objects_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    type_id: int | None = None,
    keep_terminal: bool = True,
    page_files: str | None = None,
    file_format: str = "csv",
    max_columns: int | None = None,
) -> DataFrame:
    """Export the objects from landed pages with all fields, including those not in the schema.

    The file has one column per dotted path found in any object, in alphabetical order, with arrays
    serialised as JSON; for very wide tables, see `flat_pages_export`. Returns the same cells in
    long format: page_id, pos, type_id, path and value.
    """
    responses = read_responses(spark, data_dir, "object_pages", page_files, type_id)
    extension = resolve_format(file_format)
    column_limit = max_columns or MAX_COLUMNS.get(extension)
    run_params = {
        "type_id": type_id,
        "keep_terminal": keep_terminal,
        "max_columns": column_limit,
    }
    output = JobOutput(out_dir, "page_objects_export", [responses], **run_params)
    filtered = (
        responses if type_id is None else responses.filter(f"type_id = {int(type_id)}")
    )
    objects = _extract_page_fields(
        parse_pages(tag_value_types(filtered), "string"), keep_terminal
    )
    tables = _export_flattened_tables(output, objects, "''", column_limit)
    output.publish(
        f"objects.{extension}", partial(write_tables, tables, file_format=extension)
    )
    return objects.selectExpr("page_id", "pos", "type_id", "inline(fields)").drop(
        "kind", "nested"
    )


def flat_pages_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    types: tuple[int, ...] = (),
    file_format: str = "csv",
    max_columns: int | None = None,
) -> DataFrame:
    """Export the landed objects of each type (all types by default) with all of their fields.

    Writes `objects/type_id=N`, with one column per path found in that type. Terminal pages are
    excluded; the `pages` table and its report record which pages were used. Returns each non-null
    cell with its JSON type: floats in `number`, arrays in `items` and everything else in `value`.

    A type may have any number of paths. If it exceeds `max_columns` (by default the format's
    limit), it is written in column shards. The `columns` manifest records each path's location.
    """
    responses = read_table(spark, data_dir, "object_pages")
    extension = resolve_format(file_format)
    column_limit = max_columns or MAX_COLUMNS.get(extension)
    run_params = {"types": types, "format": extension, "max_columns": column_limit}
    output = JobOutput(out_dir, "flat_pages_export", [responses], **run_params)
    filtered = (
        responses.filter(responses["type_id"].isin(*types)) if types else responses
    )
    is_usable = "returnert > 0 AND NOT terminal"
    pages = stage(
        parse_pages(tag_value_types(filtered), "string"),
        n_used=f"count_if({is_usable})",
    )
    output.table(
        "pages",
        pages.rows.selectExpr(
            "page_id", "type_id", "returnert", f"{is_usable} AS used"
        ),
        fetched="coalesce(sum(greatest(returnert, 0)), 0)",
        pages_left_out="count_if(NOT used)",
        success="count_if(used) > 0",
    )
    if not pages.measures["n_used"]:
        log.error("The download behind %s has no usable page", output.folder)

    objects = _extract_page_fields(pages.rows, keep_terminal=False)
    tables = _export_flattened_tables(
        output, objects, "concat('type_id=', type_id, '/')", column_limit
    )
    publish_tables(tables, output.path("objects"), extension)
    cells = objects.selectExpr("page_id", "pos", "type_id", "inline(fields)")
    return cells.filter("value IS NOT NULL").selectExpr(
        "page_id",
        "pos",
        "path",
        "type_id",
        "kind",
        "IF(kind IN ('float', 'list'), NULL, value) AS value",
        "IF(kind = 'float', double(value), NULL) AS number",
        "IF(kind = 'list', value, NULL) AS items",
        "IF(kind = 'list', json_array_length(value), NULL) AS n_items",
    )


def _extract_page_fields(pages: DataFrame, keep_terminal: bool) -> DataFrame:
    usable_pages = pages.filter(f"returnert > 0 AND ({keep_terminal} OR NOT terminal)")
    exploded = usable_pages.selectExpr(
        "page_id", "type_id", "posexplode(elements) AS (pos, element)"
    )
    return extract_field_values(exploded)


def _export_flattened_tables(
    output: JobOutput, objects: DataFrame, folder: Sql, max_columns: int | None
) -> TableSet:
    """Build a table per `folder` with one column per path, and publish the column manifest."""
    records = objects.selectExpr(
        f"{folder} folder", "concat(page_id, ':', pos) row_key", "fields"
    )
    return build_sparse_tables(
        records, output.table("columns", build_column_manifest(records, max_columns))
    )


def road_network_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tidspunkt: str | None = None,
    fylke: str | None = None,
    kommune: str | None = None,
    vegsystemreferanse: str | None = None,
    veglenketype: str | None = None,
    detaljniva: str | None = None,
    keep_terminal: bool = False,
    page_files: str | None = None,
    file_format: str = "csv",
    single_file: bool = False,
) -> DataFrame:
    """Export the drivable segments from the landed segment pages as one flat table.

    The request parameters (see `operators.requests`) filter the export. Pages are read, selected
    and reported as in `feature_table_export`. Returns the rows, keyed by page_id and pos.
    """
    responses = read_responses(spark, data_dir, "segment_pages", page_files)
    condition = segment_condition(
        tidspunkt=tidspunkt,
        fylke=fylke,
        kommune=kommune,
        vegsystemreferanse=vegsystemreferanse,
        veglenketype=veglenketype,
        detaljniva=detaljniva,
    )
    output = JobOutput(
        out_dir,
        "road_network_export",
        [responses],
        wanted=condition,
        keep_terminal=keep_terminal,
    )

    def extract_segments(pages: DataFrame) -> DataFrame:
        segments = elements(pages, "page_id", keep_terminal=keep_terminal)
        return segments.filter(f"{is_drivable()} AND {condition}")

    def to_table(pages: DataFrame) -> DataFrame:
        return flatten(extract_segments(pages).drop("page_id", "pos"))

    pages = stage(parse_pages(responses, SEGMENT)).rows
    publish_download(
        output, "road_network", pages, to_table, keep_terminal, file_format, single_file
    )
    non_struct_columns = [
        name
        for name, data_type in SEGMENT.items()
        if not data_type.startswith("struct")
    ]
    return extract_segments(pages).selectExpr(
        "page_id",
        "pos",
        *non_struct_columns,
        "geometri.*",
        ROAD_CATEGORY,
        ROAD_NUMBER,
        "vegsystemreferanse.kortform",
    )


def _export_stored_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job: str,
    wanted: Sql,
    file_format: str,
) -> DataFrame:
    """Export the stored drivable segments matching `wanted`; return them including duplicates."""
    segments = read_table(spark, data_dir, "road_segments")
    filtered = segments.filter(f"{is_drivable()} AND {wanted}")
    output = JobOutput(out_dir, job, [segments], wanted=wanted)
    publish_export(output, "road_network", flatten(filtered).distinct(), file_format)
    return filtered


def road_network_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tidspunkt: str = "2000-01-01",
    fylke: str | None = "50",
    kommune: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the drivable network of the given counties or municipalities as of a date.

    Segments must match both filters. To filter by municipality only, set `fylke` to None (or an
    empty string on the command line).
    """
    condition = segment_condition(tidspunkt=tidspunkt, fylke=fylke, kommune=kommune)
    segments = _export_stored_network(
        spark, data_dir, out_dir, "road_network_snapshot_export", condition, file_format
    )
    return deduplicate_segments(
        segments,
        "veglenkesekvensid",
        "kommune",
        ROAD_CATEGORY,
        ROAD_NUMBER,
        "startdato",
        "sluttdato",
        "lengde",
        "geometri.wkt",
    )


def local_roads_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vegsystemreferanse: str | None = "K,P,S",
    veglenketype: str | None = "Hoved,Detaljert",
    detaljniva: str | None = "VT,VTKB",
    file_format: str = "csv",
) -> DataFrame:
    """Export drivable segments by road, link type and level of detail; defaults to local roads."""
    condition = segment_condition(
        vegsystemreferanse=vegsystemreferanse,
        veglenketype=veglenketype,
        detaljniva=detaljniva,
    )
    segments = _export_stored_network(
        spark, data_dir, out_dir, "local_roads_export", condition, file_format
    )
    return deduplicate_segments(
        segments,
        ROAD_CATEGORY,
        ROAD_NUMBER,
        "vegsystemreferanse.kortform",
        "type",
        "detaljniva",
        "kommune",
        "sluttdato",
        "lengde",
    )


def export_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    formats: tuple[str, ...] = ("CSV", "Txt", "dbf"),
) -> DataFrame:
    """Export the object columns that are hardest to serialise in each format and read them back.

    Free-text notes, arrays with nulls, doubles and booleans all round-trip unchanged; only empty
    strings become null.
    """
    objects = read_table(spark, data_dir, "road_objects")
    output = JobOutput(out_dir, "export_round_trip", [objects], formats=formats)
    cells = objects.selectExpr(
        "row_id",
        f"{lookup_first('egenskaper.navn', literal(NOTE_ATTRIBUTE), 'egenskaper.verdi')} AS note",
        "lokasjon.kommuner",
        "geometri.lengde AS geometrilengde",
        "geometri.egengeometri AS har_egengeometri",
    )

    def write_and_read_back(index: int, requested_format: str) -> DataFrame:
        extension = publish_export(output, f"cells_{index}", cells, requested_format)
        path = output.path(f"cells_{index}.{extension}")
        return read_export(spark, path, cells.schema, extension).selectExpr(
            f"{literal(requested_format)} AS requested",
            f"'{extension}' AS extension",
            "*",
        )

    return union(
        write_and_read_back(*indexed_format) for indexed_format in enumerate(formats, 1)
    )
