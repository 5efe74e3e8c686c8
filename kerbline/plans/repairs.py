"""Data repair jobs that build change-set documents from stored objects, one set per type."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import parse_date
from kerbline.functions.edges import line_locate_point
from kerbline.functions.lists import all_related_ids, lookup_first
from kerbline.functions.sql import literal, matches
from kerbline.functions.wkt import parse_line, parse_point
from kerbline.object_types import AREA_ATTRIBUTE
from kerbline.operations import CLOSE, ID_KEY, PARTIAL_UPDATE, format_yes_no
from kerbline.operators.catalogue import DEFAULT_CATALOGUE_VERSION, attributes
from kerbline.operators.changesets import (
    DEFAULT_DOCUMENT_SIZE,
    build_documents_per_type,
)
from kerbline.operators.frames import summarise, with_column_evaluated_once
from kerbline.operators.proximity import find_nearest_lines
from kerbline.operators.rings import DEFAULT_RING_THRESHOLD, close_rings, parse_lines
from kerbline.operators.segments import get_in_service_segments
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import IS_OPEN, VALIDITY_PERIOD, get_current_rows
from kerbline.plans.linear import stranded_objects
from kerbline.scratch import stage
from kerbline.sinks.documents import publish_documents
from kerbline.sinks.outputs import JobOutput
from kerbline.sources.tables import read_table, read_tables

# Distances within this tolerance, in metres, are treated as ties.
_TIE_TOLERANCE_M = 0.000001


def orphan_close_changesets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Generate change sets that close open objects whose parents have all ended.

    The close date is the latest parent end date, or the object's own start date if that is later.
    The close cascades if the object has children. An object stays open if any of its parents is
    missing from the store.
    """
    objects = read_table(spark, data_dir, "road_objects")
    document_options = {
        "catalogue_version": catalogue_version,
        "size": document_size,
        "id_key": id_key,
    }
    output = JobOutput(
        out_dir, "orphan_close_changesets", [objects], **document_options
    )
    candidates = get_current_rows(
        objects,
        where=f"metadata.versjon IS NOT NULL AND {IS_OPEN}",
        start_day=VALIDITY_PERIOD["start_day"],
        parents=all_related_ids("relasjoner.foreldre"),
        kaskade=f"size({all_related_ids('relasjoner.barn')}) > 0",
    ).selectExpr("*", "explode(parents) AS parent_id")
    closed_parents = get_current_rows(
        objects, where=f"NOT {IS_OPEN}", end_day=VALIDITY_PERIOD["end_day"]
    ).selectExpr("object_id AS parent_id", "end_day")
    key_cols = ["object_id", "type_id", "versjon"]
    close_dates = summarise(
        skew_safe_join(candidates, closed_parents, ["parent_id"], "left"),
        [*key_cols, "kaskade"],
        lukkedato="IF(count(end_day) = count(*), string(max(greatest(start_day, end_day))), NULL)",
    )
    orphans = output.table("entries", close_dates.filter("lukkedato IS NOT NULL"))
    publish_documents(
        output, build_documents_per_type(orphans, CLOSE, **document_options)
    )
    cascade_expr = f"{format_yes_no('kaskade')} AS {CLOSE.cascade_key}"
    return orphans.selectExpr(*key_cols, "lukkedato", cascade_expr)


def outline_polygon_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ring_threshold: float = DEFAULT_RING_THRESHOLD,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Convert linestring outlines to polygons for open objects whose type has an area attribute.

    The documents are partial updates that set the area attribute. Outlines that cannot be
    converted are written to `not_converted` with the reason.
    """
    objects, catalogue = tables = read_tables(
        spark, data_dir, "road_objects", "catalogue_types"
    )
    document_options = {
        "catalogue_version": catalogue_version,
        "size": document_size,
        "id_key": id_key,
    }
    output = JobOutput(
        out_dir,
        "outline_polygon_updates",
        tables,
        threshold=ring_threshold,
        **document_options,
    )
    area_attributes_expr = (
        f"filter(egenskapstyper, a -> a.navn = {literal(AREA_ATTRIBUTE)})"
    )
    area_attribute_ids = catalogue.selectExpr(
        "type_id", f"array_min({area_attributes_expr}.id) AS area_id"
    )
    outlines = get_current_rows(
        skew_safe_join(objects, area_attribute_ids, ["type_id"], "left"),
        where=f"area_id IS NOT NULL AND geometri.wkt RLIKE '(?i)LINESTRING' AND {IS_OPEN}",
        attribute_id="area_id",
        wkt="geometri.wkt",
    )
    key_cols = ["object_id", "type_id", "versjon", "attribute_id"]
    lines = parse_lines(stage(outlines.select(*key_cols, "wkt")).rows)
    rings = close_rings(lines, "object_id", ring_threshold)
    conversion_results = stage(
        rings.select(*key_cols, "area", "polygon_wkt", "status")
    ).rows
    failed = conversion_results.filter("status != 'ok'").selectExpr(
        *key_cols, "status AS reason"
    )
    output.set_aside("not_converted", failed)

    polygons = conversion_results.filter("status = 'ok'").drop("status")
    edits = polygons.selectExpr(
        *key_cols,
        "string(NULL) AS stedfesting",
        "to_json(array(struct(attribute_id AS typeId, array(polygon_wkt) AS verdi))) AS egenskaper",
    )
    publish_documents(
        output, build_documents_per_type(edits, PARTIAL_UPDATE, **document_options)
    )
    return polygons


def attribute_repair_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Normalise case, spaces and format of open objects' attribute values to match the catalogue.

    A value that matches exactly one allowed value case-insensitively is replaced by that value.
    Decimal commas become decimal points, and DD.MM.YYYY becomes YYYY-MM-DD. All repairs for an
    object are combined into one partial update.
    """
    objects, catalogue = tables = read_tables(
        spark, data_dir, "road_objects", "catalogue_types"
    )
    document_options = {
        "catalogue_version": catalogue_version,
        "size": document_size,
        "id_key": id_key,
    }
    output = JobOutput(out_dir, "attribute_repair_updates", tables, **document_options)
    is_open_version = f"metadata.versjon IS NOT NULL AND {IS_OPEN}"
    current_rows = get_current_rows(
        objects, is_open_version, ids="egenskaper.id", texts="egenskaper.verdi"
    )
    key_cols = ["object_id", "attribute_id", "type_id", "versjon"]
    values = current_rows.selectExpr(
        "*", "explode(array_distinct(ids)) AS attribute_id"
    ).selectExpr(
        *key_cols, f"{lookup_first('ids', 'attribute_id', 'texts')} AS old_value"
    )
    trimmed_value = "trim(old_value)"
    allowed_matches = f"array_distinct(filter(allowed, choice -> lower(choice) = lower({trimmed_value})))"
    iso_date = f"array_join(reverse(split({trimmed_value}, '[.]')), '-')"
    normalised_values = skew_safe_join(
        values, attributes(catalogue), ["type_id", "attribute_id"]
    ).selectExpr(
        *key_cols,
        "IF(array_size(allowed) > 0, 'allowed', IF(datatype = 'Dato', 'date', 'decimal')) AS rule",
        "old_value",
        f"""CASE WHEN array_size(allowed) > 0 THEN IF(size({allowed_matches}) = 1, get({allowed_matches}, 0), NULL)
            WHEN datatype = 'Flyttall' AND {matches(trimmed_value, r"-?\d+,\d+")}
                THEN replace({trimmed_value}, ',', '.')
            WHEN datatype = 'Dato' AND {matches(trimmed_value, r"\d\d\.\d\d\.\d{4}")}
                THEN IF({parse_date(iso_date)} IS NULL, NULL, {iso_date})
        END AS new_value""",
    )
    repairs = output.table(
        "repairs", normalised_values.filter("new_value != old_value")
    )
    new_values_expr = (
        "sort_array(collect_list(struct(attribute_id typeId, array(new_value) verdi)))"
    )
    edits = summarise(
        repairs,
        ["object_id", "type_id", "versjon"],
        egenskaper=f"to_json({new_values_expr})",
    ).selectExpr("*", "string(NULL) AS stedfesting")
    publish_documents(
        output, build_documents_per_type(edits, PARTIAL_UPDATE, **document_options)
    )
    return repairs


def relocation_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    radius_m: float = 50.0,
    catalogue_version: str = DEFAULT_CATALOGUE_VERSION,
    document_size: int = DEFAULT_DOCUMENT_SIZE,
    id_key: str = ID_KEY,
) -> DataFrame:
    """Snap each stranded point object to a position on the nearest drivable link sequence.

    The documents are partial updates of the location. Objects with no road within `radius_m` are
    written to `out_of_reach` and returned with a null segment.
    """
    objects, segments = tables = read_tables(
        spark, data_dir, "road_objects", "road_segments"
    )
    document_options = {
        "catalogue_version": catalogue_version,
        "size": document_size,
        "id_key": id_key,
    }
    output = JobOutput(
        out_dir, "relocation_updates", tables, radius_m=radius_m, **document_options
    )
    key_cols = ["object_id", "type_id", "versjon"]
    geometries = get_current_rows(
        objects, "geometri.wkt RLIKE '(?i)POINT'", wkt="geometri.wkt"
    )
    stranded = geometries.join(stranded_objects(spark, data_dir), key_cols)
    points = with_column_evaluated_once(stranded, "point", parse_point("wkt")).filter(
        "point IS NOT NULL"
    )
    points = stage(points.select(*key_cols, "point.x", "point.y")).rows

    segment_cols = (
        "veglenkesekvensid AS sequence_id",
        "startposisjon",
        "sluttposisjon",
        "geometri.wkt",
    )
    in_service_segments = get_in_service_segments(
        segments.filter("startposisjon < sluttposisjon"), *segment_cols
    )
    roads = stage(
        with_column_evaluated_once(in_service_segments, "line", parse_line("wkt")).drop(
            "wkt"
        )
    ).rows
    nearest = find_nearest_lines(
        points, roads.selectExpr("segment_id AS id", "line"), radius_m, _TIE_TOLERANCE_M
    )
    line_fraction = line_locate_point("x", "y", "line", _TIE_TOLERANCE_M)
    snapped_points = skew_safe_join(
        nearest.withColumnRenamed("id", "segment_id"), roads, ["segment_id"]
    ).selectExpr(
        "x",
        "y",
        "segment_id",
        "sequence_id",
        f"startposisjon + (sluttposisjon - startposisjon) * {line_fraction} AS position",
    )
    relocations = output.table(
        "positions",
        skew_safe_join(points, snapped_points, ["x", "y"], "left").drop("x", "y"),
    )
    output.set_aside(
        "out_of_reach", relocations.filter("segment_id IS NULL").select(*key_cols)
    )

    location_expr = "struct(sequence_id AS veglenkesekvensid, position AS posisjon)"
    edits = relocations.filter("segment_id IS NOT NULL").selectExpr(
        *key_cols,
        f"to_json(struct(array({location_expr}) AS punkt)) stedfesting",
        "string(NULL) egenskaper",
    )
    publish_documents(
        output, build_documents_per_type(edits, PARTIAL_UPDATE, **document_options)
    )
    return relocations
