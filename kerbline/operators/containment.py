"""Spatial join of points and lines to polygons, using a multi-level grid to handle mixed sizes."""

from pyspark.sql import DataFrame

from kerbline.functions.edges import (
    edges_with_bbox,
    bboxes_intersect,
    ring_contains_point,
    edges_intersect,
)
from kerbline.functions.sql import Sql, all_of, let
from kerbline.operators.frames import with_column_evaluated_once
from kerbline.operators.grid import CELL_KEYS, floor_as_double
from kerbline.operators.skew import skew_safe_join, tiled_join
from kerbline.scratch import StagedTable, stage

# The finest cell size in metres, and the grid level at which cells become unbounded.
_FINEST_CELL, _TOP_LEVEL = 32, 512
_CELL_SIZE = f"({_FINEST_CELL} * pow(4, level))"


def match_shapes_to_rings(
    shapes: DataFrame, rings: DataFrame, shape_key: str, ring_key: str
) -> DataFrame:
    """Join each `shape` to the simple closed `ring` geometries that it touches or lies within.

    Returns the other columns of both inputs, plus `relation`: 'border' if the shape shares any
    point with the ring, otherwise 'inside'. A shape is a line, or a point represented as a
    zero-length line. Keys must be unique in both inputs. The geometric predicates are exact.
    """
    pairs = _join_overlapping_boxes(
        _compute_bounding_boxes(shapes, shape_key, "shape"),
        _compute_bounding_boxes(rings, ring_key, "ring"),
    )
    shape_edges = shapes.selectExpr(
        "* EXCEPT (shape)", f"{edges_with_bbox('shape')} AS strokes"
    )
    ring_edges = rings.selectExpr(
        "* EXCEPT (ring)", f"{edges_with_bbox('ring')} AS sides"
    )
    candidates = skew_safe_join(
        skew_safe_join(pairs, shape_edges, [shape_key]), ring_edges, [ring_key]
    )

    nearby_edges = f"filter(strokes, _b -> {bboxes_intersect('_b', 'other_box')})"
    intersects = f"{bboxes_intersect('_a', 'box')} AND exists(_near, _b -> {edges_intersect('_a', '_b')})"
    # A shape that does not intersect the ring lies entirely on the same side as its first vertex.
    relation = f"""CASE WHEN {let("_near", nearby_edges, f"exists(sides, _a -> {intersects})")} THEN 'border'
        WHEN {ring_contains_point("sides", "strokes[0].x1", "strokes[0].y1")} THEN 'inside' END"""
    matches = with_column_evaluated_once(candidates, "relation", relation).filter(
        "relation IS NOT NULL"
    )
    return matches.drop("box", "other_box", "strokes", "sides")


def _compute_bounding_boxes(df: DataFrame, key: str, geometry_col: str) -> StagedTable:
    """Compute each line's `box` and `own_level`, the finest level with cells larger than the box."""
    bounds = (
        f"array_{bound}({geometry_col}.{axis}) {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xy"
    )
    boxes = df.selectExpr(key, f"struct({', '.join(bounds)}) AS box")
    extent_in_cells = f"greatest(box.max_x - box.min_x, box.max_y - box.min_y) * 1.01D / {_FINEST_CELL}"
    level = f"ceil(least(log(4, greatest({extent_in_cells}, 1)), {_TOP_LEVEL})) AS own_level"
    return stage(boxes.selectExpr("*", level), levels="collect_set(own_level)")


def _cell_index(coordinate: Sql) -> Sql:
    return floor_as_double(f"{coordinate} / {_CELL_SIZE}")


def _explode_to_cells(boxes: StagedTable, other_boxes: StagedTable) -> DataFrame:
    """Explode each box into the cells it overlaps, at most four per level.

    Covers the box's own level and every coarser level used by `other_boxes`.
    """
    levels = ", ".join(
        ["own_level", *(f"{level}L" for level in other_boxes.measures["levels"])]
    )
    df = boxes.rows.selectExpr(
        "*", f"explode(array_distinct(array({levels}))) AS level"
    )
    df = df.filter("level >= own_level")
    for axis in "xy":
        cell_indices = ", ".join(
            _cell_index(f"box.{bound}_{axis}") for bound in ("min", "max")
        )
        df = df.selectExpr(
            "*", f"explode(array_distinct(array({cell_indices}))) AS c{axis}"
        )
    return df


def _join_overlapping_boxes(left: StagedTable, right: StagedTable) -> DataFrame:
    """Return each pair of overlapping boxes exactly once.

    To avoid duplicates, a pair is kept only at the larger box's level, in the cell that contains
    the minimum corner of the intersection.
    """
    right_cells = _explode_to_cells(right, left).withColumnsRenamed(
        {"box": "other_box", "own_level": "other"}
    )
    overlap_min = {
        axis: f"greatest(box.min_{axis}, other_box.min_{axis})" for axis in "xy"
    }
    conditions = [
        "level = greatest(own_level, other)",
        bboxes_intersect("box", "other_box"),
        *(
            f"c{axis} = {_cell_index(coordinate)}"
            for axis, coordinate in overlap_min.items()
        ),
    ]
    pairs = tiled_join(
        _explode_to_cells(left, right), right_cells, ["level", *CELL_KEYS]
    )
    return pairs.filter(all_of(conditions)).drop(
        "level", "own_level", "other", *CELL_KEYS
    )
