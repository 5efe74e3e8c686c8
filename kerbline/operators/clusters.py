"""Single-linkage clustering of points, avoiding all-pairs comparisons in dense areas."""

from pyspark.sql import DataFrame

from kerbline.functions.lines import distance
from kerbline.functions.sql import literal
from kerbline.operators.frames import summarise, union
from kerbline.operators.graphs import connected_components
from kerbline.operators.grid import (
    CELL_KEYS,
    validate_radius,
    floor_as_double,
    with_grid_cell,
)
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import union_staged_tables, stage

# Two cells with at most this many points each are compared point by point.
_SMALL_CELL_THRESHOLD = 32


def cluster_points(points: DataFrame, radius: float) -> DataFrame:
    """Cluster points (id, x, y) by transitively linking those within `radius` of each other.

    Returns id, `cluster_id` (the cluster's lowest id) and `cluster_size`. Grid cells are small
    enough that all points in a cell are connected, so the graph needs one node per cell rather
    than one edge per pair of points.
    """
    radius = validate_radius(radius)
    cell_size = radius / 1.5
    cell_points = stage(with_grid_cell(points, literal(cell_size))).rows
    cells = stage(_summarise_cells(cell_points)).rows
    edges = _find_linked_cells(cell_points, cells, cell_size, radius)
    components = connected_components(edges).withColumnRenamed("node", "cell_id")
    labelled_cells = (
        cells.selectExpr(*CELL_KEYS, "cell.id AS cell_id", "cell.n")
        .join(components, "cell_id", "left")
        .selectExpr(
            *CELL_KEYS, "cell_id", "n", "coalesce(component, cell_id) AS component"
        )
    )
    clusters = summarise(
        labelled_cells, ["component"], cluster_id="min(cell_id)", cluster_size="sum(n)"
    )
    return skew_safe_join(
        cell_points, skew_safe_join(labelled_cells, clusters, ["component"]), CELL_KEYS
    ).select("id", "cluster_id", "cluster_size")


def _summarise_cells(cell_points: DataFrame) -> DataFrame:
    """Return each cell's point count, bounding box and representative point (the lowest id)."""
    return summarise(
        cell_points,
        CELL_KEYS,
        cell="struct(cx, cy, count(*) AS n, min(id) AS id, min_by(x, id) AS x, min_by(y, id) AS y,"
        " min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y)",
    )


def _find_linked_cells(
    cell_points: DataFrame, cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return the cell pairs (src, dst, place) that have points within `radius` of each other.

    A pair is accepted if its representative points are within `radius`, and pruned if its bounding
    boxes are farther apart than that. For the remaining pairs, small cells are compared point by
    point, while dense cells are split into quadrants and tested again to avoid a full cross join.
    """
    radius_sql = literal(radius)
    forward_offsets = [
        (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
    ]
    neighbours = ", ".join(
        f"struct(cx + {dx} AS cx, cy + {dy} AS cy)" for dx, dy in forward_offsets
    )
    pairs = (
        cells.selectExpr("cell AS a", f"inline(array({neighbours}))")
        .join(cells.withColumnRenamed("cell", "b"), CELL_KEYS)
        .selectExpr(
            "a.id AS src", "b.id AS dst", "struct(rint(cx / 64), cy) AS place", "a", "b"
        )
    )
    bbox_gaps = ", ".join(
        f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
        for axis in "xy"
    )
    within_radius = f"{distance('a', 'b')} <= {radius_sql}"
    staged_candidates = []
    while True:
        candidates = stage(
            pairs.filter(f"hypot({bbox_gaps}) <= {radius_sql}"),
            largest=f"max(IF({within_radius}, 0, greatest(a.n, b.n)))",
        )
        staged_candidates.append(candidates)
        linked_pairs = (
            candidates.rows.filter(within_radius).select("src", "dst").distinct()
        )
        unresolved_pairs = skew_safe_join(
            candidates.rows, linked_pairs, ["src", "dst"], "left_anti"
        )
        unresolved_cells = (
            unresolved_pairs.selectExpr("inline(array(a, b))")
            .select(CELL_KEYS)
            .distinct()
        )
        if (candidates.measures["largest"] or 0) <= _SMALL_CELL_THRESHOLD:
            break
        cell_size /= 2
        remaining_points = skew_safe_join(
            cell_points, unresolved_cells, CELL_KEYS, "left_semi"
        ).drop(*CELL_KEYS)
        cell_points = stage(with_grid_cell(remaining_points, literal(cell_size))).rows
        quadrants = _summarise_cells(cell_points).selectExpr(
            *(f"{floor_as_double(f'{key} / 2')} AS {key}" for key in CELL_KEYS), "cell"
        )
        pairs = _join_cell_contents(unresolved_pairs, quadrants)

    point_pairs = _join_cell_contents(
        unresolved_pairs, cell_points.selectExpr(*CELL_KEYS, "struct(x, y) AS cell")
    )
    matches = (
        df.filter(within_radius)
        for df in (union_staged_tables(staged_candidates), point_pairs)
    )
    return union(df.select("src", "dst", "place") for df in matches)


def _join_cell_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand each cell pair (`a`, `b`) into the cross product of the cells' rows in `contents`."""
    for side, other_side in (("a", "b"), ("b", "a")):
        keyed_pairs = pairs.selectExpr(
            "src", "dst", "place", other_side, f"{side}.cx", f"{side}.cy"
        )
        pairs = skew_safe_join(
            contents.withColumnRenamed("cell", side), keyed_pairs, CELL_KEYS
        ).drop(*CELL_KEYS)
    return pairs.select("src", "dst", "place", "a", "b")
