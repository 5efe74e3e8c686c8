"""Spatial proximity queries using planar distances in metres."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.lines import start_point
from kerbline.functions.sql import Sql
from kerbline.functions.wkt import parse_line, parse_point
from kerbline.object_types import DAMAGE_REPORT
from kerbline.operators.clusters import cluster_points
from kerbline.operators.frames import with_column_evaluated_once
from kerbline.operators.proximity import find_pairs_within_radius, find_nearest_lines
from kerbline.operators.segments import IN_SERVICE
from kerbline.operators.skew import skew_safe_join
from kerbline.operators.versions import IS_OPEN, get_current_rows
from kerbline.scratch import stage
from kerbline.sources.tables import read_table, read_tables

# Distances within this tolerance are treated as ties, e.g. at a node shared by two segments.
_TIE_TOLERANCE_M = 1e-6


def _read_point_objects(spark: SparkSession, data_dir: str, where: Sql) -> DataFrame:
    """Return id, type_id, x and y for the current point objects that match `where`."""
    objects = read_table(spark, data_dir, "road_objects")
    current_rows = get_current_rows(objects, where, point=parse_point("geometri.wkt"))
    return current_rows.filter("point IS NOT NULL").selectExpr(
        "object_id AS id", "type_id", "point.x", "point.y"
    )


def nearby_duplicate_objects(
    spark: SparkSession, data_dir: str, *, radius_m: float = 1.0
) -> DataFrame:
    """Find likely duplicates: pairs of open point objects of the same type within `radius_m`."""
    points = stage(_read_point_objects(spark, data_dir, IS_OPEN)).rows
    return find_pairs_within_radius(points, radius_m, ["type_id"]).selectExpr(
        "id_a AS object_a", "id_b AS object_b", "type_id", "distance AS distance_m"
    )


def nearest_segment(
    spark: SparkSession, data_dir: str, *, radius_m: float = 50.0
) -> DataFrame:
    """Find the nearest drivable segment to the first vertex of each survey line.

    The segment and distance are null if no segment is within `radius_m`.
    """
    survey_lines, segments = read_tables(
        spark, data_dir, "survey_lines", "road_segments"
    )
    lines_with_start = with_column_evaluated_once(
        survey_lines, "anchor", start_point(f"({parse_line('wkt')})")
    )
    start_points = stage(
        lines_with_start.filter("anchor IS NOT NULL")
        .select("geom_id", "anchor.x", "anchor.y")
        .distinct()
    ).rows
    roads = with_column_evaluated_once(
        segments.filter(IN_SERVICE), "line", parse_line("geometri.wkt")
    )
    nearest = find_nearest_lines(
        start_points,
        roads.selectExpr("segment_id AS id", "line"),
        radius_m,
        _TIE_TOLERANCE_M,
    )
    return skew_safe_join(start_points, nearest, ["x", "y"], "left").selectExpr(
        "geom_id", "id AS segment_id", "distance AS distance_m"
    )


def damage_hotspots(
    spark: SparkSession, data_dir: str, *, radius_m: float = 25.0, min_reports: int = 3
) -> DataFrame:
    """Cluster damage reports by single linkage within `radius_m`.

    Clusters with at least `min_reports` reports are hotspots.
    """
    reports = _read_point_objects(spark, data_dir, f"type_id = {DAMAGE_REPORT}").drop(
        "type_id"
    )
    return cluster_points(reports, radius_m).selectExpr(
        "id AS object_id",
        f"IF(cluster_size >= {int(min_reports)}, cluster_id, NULL) AS hotspot_id",
        "cluster_size AS group_size",
    )
