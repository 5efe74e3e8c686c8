"""Build wide feature tables from raw API pages and from stored object records."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_json

from kerbline.functions.lists import attribute_value, lookup_first
from kerbline.functions.sql import alias_columns, identifier, literal
from kerbline.object_types import RETAINING_EDGE
from kerbline.operators.catalogue import COLUMN_PREFIX, GEOMETRY_MARKER
from kerbline.operators.features import (
    BASE_COLUMNS,
    LIST_CELL_COLUMNS,
    ColumnGroups,
    cell_columns,
    feature_cells,
    build_feature_table,
    collect_type_labels,
    build_type_layouts,
)
from kerbline.operators.flatten import normalize_column_names
from kerbline.operators.frames import (
    first_per_key,
    summarise,
    with_column_evaluated_once,
)
from kerbline.operators.ordered import scan, split_hint, total
from kerbline.operators.requests import (
    requires_history,
    select_included_sections,
    object_condition,
    parse_request,
    select_objects,
)
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import get_current_rows, get_full_current_rows
from kerbline.schemas import OBJECT
from kerbline.scratch import stage
from kerbline.sinks.exports import publish_download, publish_export
from kerbline.sinks.formats import TEXT_FORMATS, is_nested, resolve_format
from kerbline.sinks.outputs import JobOutput
from kerbline.sinks.table_files import TableSet, publish_tables
from kerbline.sinks.workbooks import MAX_ROWS, write_named_workbooks
from kerbline.sources.pages import (
    LATEST_ELEMENT_ORDER,
    elements,
    parse_pages,
    read_responses,
)
from kerbline.sources.tables import read_catalogue, read_table, read_tables
from kerbline.sources.workbooks import read_workbooks

# The retaining-edge summary always exposes these columns, regardless of the catalogue contents.
_RETAINING_EDGE_SUMMARY_COLUMNS = (
    "et_48701",
    "et_48702",
    "et_48705",
    "et_48705_noyaktighet",
    "et_48703",
    "et_48704",
    "forelder_601",
    "forelder_300",
    "barn_603",
    "barn_613",
)
_LOCATION_SUMMARY_COLUMNS = ("Kommuner", "Fylker", "Vegsystemreferanser", "Geometri")


def feature_table_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    type_id: int = RETAINING_EDGE,
    request: str | None = None,
    attributes: bool = True,
    quality: bool = True,
    relations: bool = True,
    road_reference: bool = True,
    geometry: bool = True,
    keep_terminal: bool = False,
    page_files: str | None = None,
    catalogue_files: str | None = None,
    file_format: str = "csv",
    single_file: bool = False,
) -> DataFrame:
    """Export the raw pages of one object type as a wide feature table.

    The catalogue defines the attribute and relation columns, and five flags select the column
    groups. Like a client following pagination links, the job skips terminal pages unless
    `keep_terminal` is set; its report shows how much was skipped. Either input table can be
    replaced by a directory of JSON files. Returns the exported rows, keyed by page_id and pos,
    with the most commonly used columns under short aliases.

    A `request` such as 'fylke=50&inkluder=egenskaper' filters the export the same way it would
    filter the download (see `operators.requests`).
    """
    request_params = parse_request(request)
    request_filter = object_condition(**request_params)
    responses = read_responses(spark, data_dir, "object_pages", page_files, type_id)
    catalogue = read_catalogue(spark, data_dir, catalogue_files)
    groups = ColumnGroups(attributes, quality, relations, road_reference, geometry)
    output = JobOutput(
        out_dir,
        "feature_table_export",
        [responses, catalogue],
        type_id=type_id,
        request=request,
        groups=groups,
        keep_terminal=keep_terminal,
    )
    labels = collect_type_labels(catalogue, type_id)

    def to_feature_table(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        objects = elements(pages, "page_id", "fetched_at", keep_terminal=keep_terminal)
        if request_params and not requires_history(request_params):
            objects = first_per_key(
                objects, ["id"], f"metadata.versjon DESC, {LATEST_ELEMENT_ORDER}"
            )
        selected = select_included_sections(
            objects.filter(request_filter), request_params
        )
        return build_feature_table(selected, labels, groups, keep)

    pages = stage(
        parse_pages(responses.filter(f"type_id = {int(type_id)}"), OBJECT)
    ).rows
    name = f"features_{type_id}"
    publish_download(
        output, name, pages, to_feature_table, keep_terminal, file_format, single_file
    )
    return _select_summary_columns(
        to_feature_table(pages, ("page_id", "pos")), labels, type_id
    )


def _select_summary_columns(
    table: DataFrame, labels: list[Row], type_id: int
) -> DataFrame:
    pivot_headers = {}
    for label in labels:
        alias = f"{COLUMN_PREFIX[label.kind].lower()}{label.ref_id}"
        pivot_headers[alias] = label.column_name
        if label.kind == "attribute" and GEOMETRY_MARKER in label.label:
            pivot_headers[f"{alias}_noyaktighet"] = f"{label.column_name}.Nøyaktighet"
    if type_id == RETAINING_EDGE:
        pivot_headers = {
            alias: pivot_headers.get(alias) for alias in _RETAINING_EDGE_SUMMARY_COLUMNS
        }
    headers = {
        "object_id": "objektId",
        **{column.header.lower(): column.header for column in BASE_COLUMNS[1:]},
        **pivot_headers,
        **{header.lower(): header for header in _LOCATION_SUMMARY_COLUMNS},
    }
    exported_columns = set(table.columns)
    columns = {"page_id": "page_id", "pos": "pos"}
    for alias, header in headers.items():
        if header in exported_columns:
            columns[alias] = identifier(header)
        elif alias in pivot_headers:
            columns[alias] = lit(None).cast(
                "string" if alias[:3] == "et_" else "array<bigint>"
            )
    return table.select(*columns.values()).toDF(*columns)


def requested_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    type_id: int = RETAINING_EDGE,
    request: str = "inkluder=alle&alle_versjoner=false",
    file_format: str = "csv",
) -> DataFrame:
    """Export the feature table for a download request, using the stored object records.

    Column groups are omitted if the request doesn't include their section. Returns the full wide
    table with normalized column names.
    """
    objects, catalogue = read_tables(spark, data_dir, "road_objects", "catalogue_types")
    selected = select_objects(objects, type_id, **parse_request(request))
    output = JobOutput(
        out_dir,
        "requested_feature_table",
        [objects, catalogue],
        type_id=type_id,
        request=request,
    )
    table = stage(
        build_feature_table(selected, collect_type_labels(catalogue, type_id))
    ).rows
    publish_export(output, f"features_{type_id}", table, file_format)
    return normalize_column_names(table.withColumnRenamed("objektId", "object_id"))


def feature_tables_all_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    attributes: bool = True,
    quality: bool = True,
    relations: bool = True,
    road_reference: bool = True,
    geometry: bool = True,
    file_format: str = "csv",
) -> DataFrame:
    """Export all current objects as one feature table per object type.

    Writes `features/type_id=N`; a rerun writes only the types that are still missing. Objects
    whose type is not in the catalogue are listed in `uncatalogued`. Returns the row count, the
    number of non-null attribute values, and the header for each exported type.

    Records are ranked once, on a few numeric columns, and only the current ones are pivoted. A
    single job writes the files for all types.
    """
    objects, catalogue = read_tables(spark, data_dir, "road_objects", "catalogue_types")
    groups = ColumnGroups(attributes, quality, relations, road_reference, geometry)
    extension = resolve_format(file_format)
    output = JobOutput(
        out_dir,
        "feature_tables_all_types",
        [objects, catalogue],
        groups=groups,
        format=extension,
    )
    current_keys = stage(
        get_current_rows(objects).select("object_id", "type_id", "row_id")
    ).rows
    unmatched = skew_safe_join(
        current_keys, catalogue.select("type_id"), ["type_id"], "left_anti"
    )
    output.set_aside("uncatalogued", unmatched.select("object_id", "type_id"))

    layouts = build_type_layouts(catalogue, groups)
    current_objects = objects.join(current_keys, "row_id", "left_semi")
    non_null_count = (
        f"size(filter(layout.attribute, _a -> {attribute_value('_a.id')} IS NOT NULL))"
    )
    cells = skew_safe_join(
        current_objects, layouts.drop("header"), ["type_id"]
    ).selectExpr(
        *alias_columns(feature_cells(groups)), f"{non_null_count} AS filled", "type_id"
    )
    cells = stage(
        _serialize_list_cells(cells) if extension in (*TEXT_FORMATS, "xlsx") else cells
    ).rows
    counts = summarise(cells, ["type_id"], n_rows="count(*)", n_values="sum(filled)")
    type_summaries = stage(counts.join(layouts, "type_id")).rows
    _export_wide_tables(
        cells, type_summaries, groups, output.path("features"), extension
    )
    return type_summaries.drop("layout")


def _export_wide_tables(
    cells: DataFrame,
    layouts: DataFrame,
    groups: ColumnGroups,
    parent: str,
    file_format: str,
) -> None:
    """Export one wide table per type in `layouts`, expanding its cells into that type's columns."""
    arrays = [
        c if c in LIST_CELL_COLUMNS else f"array({identifier(c)})"
        for c in cell_columns(groups)
    ]
    if file_format in TEXT_FORMATS:
        arrays = [" || ".join(f"CAST({expr} AS ARRAY<STRING>)" for expr in arrays)]
    record = f"struct({', '.join(f'{expr} AS cells_{i}' for i, expr in enumerate(arrays))}) AS record"
    folder = "concat('type_id=', type_id, '/') AS folder"
    has_row_no = "row_no" in cells.columns
    records = cells.selectExpr(
        folder, f"{'row_no' if has_row_no else 'objektId'} AS row_key", record
    )
    tables = TableSet(layouts.selectExpr(folder, "header"), records, has_row_no)
    publish_tables(tables, parent, file_format)


def _serialize_list_cells(cells: DataFrame) -> DataFrame:
    """Serialize list-valued cells as JSON."""
    nested_columns = {f.name for f in cells.schema if is_nested(f.dataType)} - set(
        LIST_CELL_COLUMNS
    )
    json_columns = {name: to_json(name) for name in nested_columns}
    json_columns["relations"] = F.expr("transform(relations, ids -> to_json(ids))")
    return cells.withColumns(json_columns)


def feature_workbooks_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    type_ids: tuple[int, ...] = (),
    request: str | None = "fylke=50,34&alle_versjoner=true",
    attributes: bool = True,
    quality: bool = True,
    relations: bool = True,
    road_reference: bool = True,
    geometry: bool = True,
    file_format: str = "xlsx",
    rows_per_workbook: int = 50_000,
) -> DataFrame:
    """Filter raw pages by a request and export each type's feature table as workbooks.

    Writes `features/type_id=N` for the given types (all by default), with objects in page order.
    Large tables are split across workbooks, each named after its first row number.
    `pages_left_out` lists skipped pages with the reason, and `uncatalogued` lists unknown types.

    Returns each row's number, object, version, attributes, counties and geometry, read back from
    the workbooks. For other formats, returns the values passed to the writer.
    """
    if not 1 <= rows_per_workbook <= MAX_ROWS:
        raise ValueError(f"A workbook holds 1 to {MAX_ROWS} rows")
    request_params = parse_request(request)
    extension = resolve_format(file_format)
    request_filter = object_condition(**request_params)
    responses, catalogue = inputs = read_tables(
        spark, data_dir, "object_pages", "catalogue_types"
    )
    if type_ids:
        responses = responses.filter(responses["type_id"].isin(*type_ids))
    pages = stage(parse_pages(responses, OBJECT)).rows
    objects = elements(pages, "type_id", "page_id", "fetched_at", keep_terminal=False)
    if request_params and not requires_history(request_params):
        latest_first = f"metadata.versjon DESC, {LATEST_ELEMENT_ORDER}"
        objects = first_per_key(objects, ["type_id", "id"], latest_first)
    sections = select_included_sections(objects, request_params).columns
    groups = ColumnGroups(
        attributes and "egenskaper" in sections,
        quality,
        relations and "relasjoner" in sections,
        road_reference and "lokasjon" in sections,
        geometry and "geometri" in sections,
    )
    run_params = dict(
        type_ids=type_ids, request=request, groups=groups, format=extension
    )
    output = JobOutput(out_dir, "feature_workbooks_export", inputs, **run_params)
    _report_excluded_objects(output, pages, catalogue)

    layouts = build_type_layouts(catalogue, groups)
    pivoted = skew_safe_join(
        objects.filter(request_filter), layouts.drop("header"), ["type_id"]
    ).selectExpr("type_id", "page_id", "pos", *alias_columns(feature_cells(groups)))
    cells = stage(_serialize_list_cells(pivoted))
    rows = scan(
        cells.rows, ["type_id"], ["page_id", "pos"], split_hint(cells), row_no=total()
    )
    if extension == "xlsx":
        return _summarise_sheets(
            _round_trip_workbooks(output, rows, layouts, groups, rows_per_workbook)
        )

    rows = stage(rows).rows
    used_layouts = layouts.join(rows.select("type_id").distinct(), "type_id")
    _export_wide_tables(rows, used_layouts, groups, output.path("features"), extension)
    arrays = (
        c if c in LIST_CELL_COLUMNS else f"array(string(`{c}`))"
        for c in cell_columns(groups)
    )
    cells_expr = (
        f"transform(concat({', '.join(arrays)}), _cell -> nullif(_cell, '')) AS cells"
    )
    return _summarise_sheets(
        skew_safe_join(rows, layouts, ["type_id"]).selectExpr("*", cells_expr)
    )


def _report_excluded_objects(
    output: JobOutput, pages: DataFrame, catalogue: DataFrame
) -> None:
    reason = """CASE
        WHEN NOT readable THEN 'failed'
        WHEN returnert <= 0 THEN 'empty'
        WHEN terminal THEN 'terminal'
        WHEN listed IS NULL THEN 'uncatalogued' END AS reason"""
    known_types = catalogue.selectExpr("type_id", "true AS listed")
    joined = skew_safe_join(pages.drop("elements"), known_types, ["type_id"], "left")
    reasons = joined.selectExpr("page_id", "type_id", "n_elements", reason)
    output.set_aside("pages_left_out", reasons.filter("reason IS NOT NULL"))
    output.set_aside(
        "uncatalogued", joined.filter("listed IS NULL").select("type_id").distinct()
    )


def _round_trip_workbooks(
    output: JobOutput,
    rows: DataFrame,
    layouts: DataFrame,
    groups: ColumnGroups,
    size: int,
) -> DataFrame:
    """Publish workbooks of up to `size` rows, then read back type_id, row_no, header and cells."""
    first_row = f"row_no - (row_no - 1) % {size}"
    workbook_rows = skew_safe_join(
        rows, layouts.drop("layout"), ["type_id"]
    ).selectExpr(
        f"format_string('type_id=%d/from-row-%012d.xlsx', type_id, {first_row}) AS file_name",
        "row_no",
        f"IF(row_no = {first_row}, header, NULL) AS header",
        f"struct({', '.join(map(identifier, cell_columns(groups)))}) AS record",
    )
    output.publish(
        "features", partial(write_named_workbooks, workbook_rows, order="row_no")
    )
    path_pattern = literal(r"type_id=(-?\d+)/from-row-(\d+)\.xlsx\z")
    return read_workbooks(output.spark, output.path("features")).selectExpr(
        f"bigint(regexp_extract(path, {path_pattern}, 1)) AS type_id",
        f"bigint(regexp_extract(path, {path_pattern}, 2)) + line AS row_no",
        "header",
        "cells",
    )


def _summarise_sheets(sheets: DataFrame) -> DataFrame:
    def lookup_cell(header: str) -> str:
        return lookup_first("header", literal(header), "cells")

    # Skip quality columns, which follow their attribute's column and share its id prefix.
    attribute_indices = f"""filter(sequence(1, size(header) - 1), _at ->
        startswith(header[_at], '{COLUMN_PREFIX["attribute"]}')
        AND substring_index(header[_at], '.', 1) != substring_index(header[_at - 1], '.', 1))"""
    return with_column_evaluated_once(sheets, "places", attribute_indices).selectExpr(
        "type_id",
        "row_no",
        f"bigint({lookup_cell('objektId')}) AS object_id",
        f"bigint({lookup_cell('Versjon')}) AS versjon",
        "transform(places, _at -> header[_at]) AS attribute_headers",
        "transform(places, _at -> cells[_at]) AS attribute_values",
        f"from_json({lookup_cell('Fylker')}, 'array<bigint>') AS fylker",
        f"{lookup_cell('Geometri')} AS geometri",
    )


def geometry_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    road_reference: bool = False,
    geometry: bool = True,
) -> DataFrame:
    """Return the base and geometry columns of all current objects as one table, for use in maps."""
    groups = ColumnGroups(False, False, False, road_reference, geometry)
    current = get_full_current_rows(read_table(spark, data_dir, "road_objects"))
    table = build_feature_table(current, groups=groups)
    return normalize_column_names(table.withColumnRenamed("objektId", "object_id"))
