"""Measure lines and convert them to points and polygons."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions import lines
from kerbline.functions.lines import POINT_METHODS
from kerbline.functions.sql import Sql, let, literal, literals
from kerbline.functions.wkt import parse_line, parse_point, parse_shape, point_wkt
from kerbline.operators.containment import match_shapes_to_rings
from kerbline.operators.frames import (
    first_per_key,
    summarise,
    with_column_evaluated_once,
)
from kerbline.operators.rings import (
    DEFAULT_RING_THRESHOLD,
    close_rings,
    parse_lines,
    with_self_intersections,
)
from kerbline.operators.versions import IS_OPEN, get_current_rows
from kerbline.scratch import stage
from kerbline.sinks.outputs import JobOutput
from kerbline.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def _read_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse survey lines, keeping duplicates. Jobs deduplicate last to shuffle less."""
    return parse_lines(read_table(spark, data_dir, "survey_lines"))


def line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid lines and compute their vertex count, length, endpoint gap and bounding box."""
    measures = _read_survey_lines(spark, data_dir).selectExpr(
        "geom_id",
        "line IS NOT NULL AS is_line",
        "IF(line IS NULL, NULL, line[0].z IS NOT NULL) AS has_z",
        "array_size(line) AS n_points",
        f"{lines.length('line')} AS length_m",
        f"{lines.endpoint_distance('line')} AS end_gap_m",
        *(
            f"array_{bound}(line.{axis}) AS {bound}_{axis}"
            for bound in ("min", "max")
            for axis in "xy"
        ),
    )
    return measures.distinct()


def _point_for_method(method: str) -> Sql:
    if method in POINT_METHODS:
        return POINT_METHODS[method]("line")
    log.error(
        "Unknown method %r gives no points; choose from %s",
        method,
        ", ".join(POINT_METHODS),
    )
    return "CAST(NULL AS STRUCT<x: DOUBLE, y: DOUBLE, z: DOUBLE>)"


def lines_to_points(
    spark: SparkSession,
    data_dir: str,
    *,
    methods: tuple[str, ...] = tuple(POINT_METHODS),
) -> DataFrame:
    """Convert each line to one point per method: centroid, midpoint, first vertex or last vertex.

    Unknown methods and geometries that aren't lines are logged and yield null coordinates.
    """
    points = _read_survey_lines(spark, data_dir).selectExpr(
        "geom_id",
        "line IS NULL AS failed",
        f"array({', '.join(map(_point_for_method, methods))}) AS points",
    )
    staged = stage(points.distinct(), failed="count_if(failed)")
    if failed_count := staged.measures["failed"]:
        log.warning(
            "%d of %d geometries are not lines and have no point",
            failed_count,
            staged.count,
        )
    return staged.rows.selectExpr(
        "geom_id", "posexplode(points) AS (i, point)"
    ).selectExpr("geom_id", f"array({literals(methods)})[i] AS method", "point.*")


def line_point_geometries(
    spark: SparkSession, data_dir: str, *, method: str = "geographical_center"
) -> DataFrame:
    """Convert each line to a WKT POINT by `method`, for use in an update; null for non-lines."""
    points = lines_to_points(spark, data_dir, methods=(method,))
    return points.selectExpr("geom_id", f"{point_wkt('struct(x, y, z)')} AS point_wkt")


def lines_to_polygons(
    spark: SparkSession,
    data_dir: str,
    *,
    ring_threshold: float = DEFAULT_RING_THRESHOLD,
) -> DataFrame:
    """Close each line into a polygon if its endpoint gap is within the threshold and it is simple.

    `status` is 'ok' or the failure reason: 'not_line', 'endpoints_too_far' or 'not_valid'.
    """
    rings = close_rings(_read_survey_lines(spark, data_dir), "geom_id", ring_threshold)
    return rings.select(
        "geom_id", "status", "n_points", "area", "polygon_wkt"
    ).distinct()


def line_simplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the self-intersections (crossings, touches and overlaps) of each unmodified line."""
    parsed = _read_survey_lines(spark, data_dir).filter("line IS NOT NULL")
    checked = with_self_intersections(parsed, "geom_id", "line")
    return checked.select(
        "geom_id", "is_closed", "n_segments", "n_contacts", "is_simple"
    ).distinct()


def ring_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    thresholds: tuple[float, ...] = (0.25, 0.5, 1, 2, 4),
) -> DataFrame:
    """Count the lines that convert to polygons at each closing threshold.

    A ring's geometry doesn't depend on the threshold, so each ring is validated only once.
    """
    parsed = _read_survey_lines(spark, data_dir).filter("line IS NOT NULL")
    rings = close_rings(parsed, "geom_id", max(thresholds)).selectExpr(
        "geom_id", f"{lines.endpoint_distance('line')} AS gap", "status = 'ok' AS valid"
    )
    count_structs = ", ".join(
        f"""struct({limit} AS threshold,
                   count_if(gap > {limit}) AS n_too_far,
                   count_if(gap <= {limit} AND NOT valid) AS n_not_valid,
                   count_if(gap <= {limit} AND valid) AS n_ok)"""
        for limit in (literal(float(threshold)) for threshold in thresholds)
    )
    return summarise(rings.distinct(), [], counts=f"array({count_structs})").selectExpr(
        "inline(counts)"
    )


def _representative_point(wkt: Sql) -> Sql:
    return f"coalesce({parse_point(wkt)}, {let('_line', parse_line(wkt), lines.centroid('_line'))})"


def object_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map point per current object from its geometry, falling back to its road location.

    Lines use their centroid. Polygons and malformed WKT yield no point.
    """
    objects = read_table(spark, data_dir, "road_objects")
    current = get_current_rows(
        objects, own="geometri.wkt", road="lokasjon.geometri.wkt"
    )
    with_own_point = with_column_evaluated_once(
        current, "own_point", _representative_point("own")
    )
    with_point = with_column_evaluated_once(
        with_own_point, "point", f"coalesce(own_point, {_representative_point('road')})"
    )
    return with_point.selectExpr(
        "object_id",
        "type_id",
        "CASE WHEN own_point IS NOT NULL THEN 'geometri' WHEN point IS NOT NULL THEN 'lokasjon'"
        " ELSE 'none' END AS source",
        "point.x",
        "point.y",
    )


def stated_length_faults(
    spark: SparkSession, data_dir: str, *, metres: float = 0.05, share: float = 0.01
) -> DataFrame:
    """Find line objects whose stated length is missing or off by more than both tolerances."""
    objects = read_table(spark, data_dir, "road_objects")
    current = get_current_rows(objects, wkt="geometri.wkt", stated_m="geometri.lengde")
    length = let("_line", parse_line("wkt"), lines.length("_line"))
    measured = with_column_evaluated_once(current, "measured_m", length).filter(
        "measured_m IS NOT NULL"
    )
    tolerance = (
        f"greatest({literal(float(metres))}, {literal(float(share))} * measured_m)"
    )
    invalid = measured.filter(
        f"stated_m IS NULL OR abs(stated_m - measured_m) > {tolerance}"
    )
    fault = "IF(stated_m IS NULL, 'missing', 'wrong') AS fault"
    return invalid.selectExpr("object_id", "type_id", fault, "stated_m", "measured_m")


def objects_in_outlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    ring_threshold: float = DEFAULT_RING_THRESHOLD,
) -> DataFrame:
    """Spatially join open point and line objects to surveyed outlines, as 'inside' or 'border'.

    Uses the object's own geometry, falling back to its road location. An object is on the border
    if it touches or crosses the ring anywhere. Lines that can't be converted to a polygon are
    written to `not_converted`.
    """
    survey_lines, objects = inputs = read_tables(
        spark, data_dir, "survey_lines", "road_objects"
    )
    output = JobOutput(
        out_dir, "objects_in_outlines", inputs, ring_threshold=ring_threshold
    )
    rings = close_rings(
        parse_lines(survey_lines), "geom_id", ring_threshold
    ).selectExpr(
        "geom_id",
        "status AS reason",
        f"IF(status = 'ok', {lines.close_ring('line')}, NULL) ring",
    )
    rings = stage(first_per_key(rings, ["geom_id"], "geom_id")).rows
    output.set_aside("not_converted", rings.filter("reason != 'ok'").drop("ring"))

    current = get_current_rows(
        objects, IS_OPEN, own="geometri.wkt", road="lokasjon.geometri.wkt"
    )
    with_shape = with_column_evaluated_once(
        current, "shape", f"nvl({parse_shape('own')}, {parse_shape('road')})"
    )
    shapes = stage(
        with_shape.filter("shape IS NOT NULL").select("object_id", "type_id", "shape")
    ).rows
    matched = match_shapes_to_rings(
        shapes, rings.filter("reason = 'ok'"), "object_id", "geom_id"
    )
    return matched.select("geom_id", "object_id", "type_id", "relation")
