"""Square grid index that turns a proximity search into an equi-join on `cx` and `cy`.

Cell indices are doubles, so that no coordinate can overflow them. The arithmetic is split across
several small projections, which keeps the generated methods short enough for the JVM to compile.
"""

from pyspark.sql import DataFrame

from kerbline.functions.edges import edge_extent
from kerbline.functions.sql import Sql

CELL_KEYS = ["cx", "cy"]
# Pad bounding boxes by this fraction of a cell, so rounding errors can't drop an overlapping cell.
_MARGIN = "0.001D"


def validate_radius(radius: float) -> float:
    """Return the search radius, which sets the cell size; raise ValueError unless it is positive."""
    if not radius > 0:
        raise ValueError(f"The radius must be above 0, not {radius}")
    return float(radius)


def floor_as_double(value: Sql) -> Sql:
    """Return the floor of `value` as a double."""
    return f"(rint({value}) - IF(rint({value}) > {value}, 1D, 0D) + 0D)"


def with_grid_cell(points: DataFrame, cell_size: Sql) -> DataFrame:
    """Add the grid cell that contains the point (`x`, `y`)."""
    return points.selectExpr(
        "*",
        *(f"{floor_as_double(f'{axis} / {cell_size}')} AS c{axis}" for axis in "xy"),
    )


def _explode_cell_range(df: DataFrame, axis: str, low: Sql, high: Sql) -> DataFrame:
    """Explode to one row per cell along an axis from `low` to `high`.

    The bounds are in cell units and must be less than 1 apart.
    """
    with_bounds = df.selectExpr(
        "*", f"{low} - {_MARGIN} AS _low", f"{high} + {_MARGIN} AS _high"
    )
    with_first_cell = with_bounds.selectExpr(
        "*", f"{floor_as_double('_low')} AS _first"
    )
    candidates = with_first_cell.selectExpr("*", "explode(array(0D, 1D)) AS _next")
    cell_expr = f"_first + _next AS c{axis}"
    return candidates.filter("_next <= _high - _first").selectExpr(
        *df.columns, cell_expr
    )


def explode_cells_in_radius(
    points: DataFrame, radius: Sql, cell_size: Sql
) -> DataFrame:
    """Explode to one row per cell within `radius` of the point (`x`, `y`).

    `cell_size` must be at least 2.1 times `radius`.
    """
    for axis in "xy":
        low, high = (f"({axis} {sign} {radius}) / {cell_size}" for sign in "-+")
        points = _explode_cell_range(points, axis, low, high)
    return points


def explode_cells_along_edge(df: DataFrame, cell_size: Sql) -> DataFrame:
    """Explode to one or more rows per cell that the `edge` column passes through.

    The edge is traversed in steps shorter than a cell, so the cost of a long diagonal scales with
    its length rather than the area of its bounding box.
    """
    with_step_count = df.selectExpr(
        "*", f"floor({edge_extent('edge')} / (0.99D * {cell_size})) + 1 AS _steps"
    )
    steps = with_step_count.selectExpr(
        "*", "explode(sequence(1L, _steps, 1L)) AS _step"
    )
    bbox_exprs = []
    for axis in "xy":
        step_delta = f"(edge.{axis}2 - edge.{axis}1) / _steps"
        bbox_exprs += [
            f"(edge.{axis}1 + {step_delta} * (_step - 0.5D)) / {cell_size} AS _mid_{axis}",
            f"abs({step_delta}) / (2 * {cell_size}) AS _half_{axis}",
        ]
    cells = steps.selectExpr(*df.columns, *bbox_exprs)
    for axis in "xy":
        low, high = (f"_mid_{axis} {sign} _half_{axis}" for sign in "-+")
        cells = _explode_cell_range(cells, axis, low, high)
    return cells.selectExpr(*df.columns, *CELL_KEYS)
