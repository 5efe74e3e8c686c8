"""Grid-based spatial joins for finding neighbouring points and nearest lines."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from kerbline.functions.edges import distance_to_edge, edge_extent, line_edges
from kerbline.functions.lines import distance
from kerbline.functions.sql import Sql, literal, literals
from kerbline.operators.frames import summarise, union, with_column_evaluated_once
from kerbline.operators.grid import (
    CELL_KEYS,
    explode_cells_along_edge,
    explode_cells_in_radius,
    validate_radius,
    with_grid_cell,
)
from kerbline.operators.skew import skew_safe_join, get_tiling_threshold, tiled_join
from kerbline.scratch import stage

# An edge that would cross more cells than this is indexed on a grid coarser by the same factor.
_MAX_CELLS_PER_EDGE = 1024
# Subdivisions per axis of a dense cell, and the maximum number of times it is subdivided.
_PARTS, _MAX_REFINEMENTS = 4, 6
# Approximate number of edges sampled from a dense cell to bound the search distance.
_SAMPLE_EDGE_COUNT = 32
_SIZED_CELL_KEYS = ["size", *CELL_KEYS]


def find_pairs_within_radius(
    points: DataFrame, radius: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `keys`, id_a < id_b and `distance` for points (id, x, y) at most `radius` apart.

    Cells are a few radii wide, so the number of candidate pairs stays proportional to the output.
    """
    radius = validate_radius(radius)
    cell_size = literal(6 * radius)
    join_keys = [*keys, *CELL_KEYS]
    indexed_points = with_grid_cell(points, cell_size).selectExpr(
        *join_keys, "struct(id, x, y) AS a"
    )
    nearby_cells = explode_cells_in_radius(points, literal(radius), cell_size)
    query_points = nearby_cells.selectExpr(*join_keys, "struct(id, x, y) AS b")
    return (
        tiled_join(indexed_points, query_points, join_keys)
        .selectExpr(
            *keys, "a.id AS id_a", "b.id AS id_b", f"{distance('a', 'b')} AS distance"
        )
        .filter(f"id_a < id_b AND distance <= {literal(radius)}")
    )


def find_nearest_lines(
    points: DataFrame, lines: DataFrame, radius: float, tie_tolerance: float
) -> DataFrame:
    """Return x, y, `id` and `distance` of the nearest line (id, line) within `radius` of each point.

    Lines within `tie_tolerance` of the minimum distance are tied, and the lowest id is chosen.
    Points and edges are deduplicated first, so duplicates don't multiply the work.
    """
    radius_sql = literal(validate_radius(radius))
    tolerance_sql = literal(float(tie_tolerance))
    min_cell_size = literal(2.1 * radius)
    grid_level = f"floor(log({_MAX_CELLS_PER_EDGE}, greatest({edge_extent('edge')} / {min_cell_size}, 1)))"
    all_edges = lines.selectExpr("id", f"explode({line_edges('line')}) AS edge")
    edges = stage(
        summarise(all_edges, ["edge"], id="min(id)").selectExpr(
            "*", f"{min_cell_size} * power({_MAX_CELLS_PER_EDGE}, {grid_level}) AS size"
        ),
        sizes="collect_set(size)",
    )
    cell_sizes = (
        f"explode(array({literals(edges.measures['sizes']) or min_cell_size})) AS size"
    )
    query_points = (
        points.select("x", "y")
        .distinct()
        .selectExpr("*", f"{radius_sql} AS bound", cell_sizes)
    )
    candidates = _generate_candidate_pairs(
        explode_cells_in_radius(query_points, radius_sql, "size"),
        explode_cells_along_edge(edges.rows, "size"),
        tolerance_sql,
    )
    edge_distances = with_column_evaluated_once(
        union(candidates), "gap", distance_to_edge("x", "y", "edge")
    )
    line_distances = summarise(
        edge_distances.filter("gap <= bound"), ["x", "y", "id"], gap="min(gap)"
    )
    nearby_lines = stage(line_distances).rows
    min_distances = summarise(nearby_lines, ["x", "y"], distance="min(gap)")
    ties = skew_safe_join(nearby_lines, min_distances, ["x", "y"]).filter(
        f"gap - distance <= {tolerance_sql}"
    )
    return summarise(ties, ["x", "y"], id="min(id)", distance="min(distance)")


def _generate_candidate_pairs(
    query_points: DataFrame, edges: DataFrame, tolerance: Sql
) -> Iterator[DataFrame]:
    """Join query points to the edges in the cells that may contain their nearest edge.

    A dense cell, with many points and many edges, is subdivided instead of joined. A sample of its
    edges gives each point an upper `bound` on its distance, and the point is then assigned only to
    the subcells within that bound.
    """
    for _ in range(_MAX_REFINEMENTS):
        counts = summarise(
            union([query_points, edges]),
            _SIZED_CELL_KEYS,
            n_places="count(x)",
            n_edges="count(id)",
        )
        is_dense = f"least(n_places, n_edges) > {get_tiling_threshold(edges)}"
        dense_cells = stage(counts.filter(is_dense).drop("n_places"))
        if not dense_cells.count:
            yield skew_safe_join(query_points, edges.hint("merge"), _SIZED_CELL_KEYS)
            return
        sparse_cell_points = skew_safe_join(
            query_points, dense_cells.rows, _SIZED_CELL_KEYS, "left_anti"
        )
        yield skew_safe_join(sparse_cell_points, edges.hint("merge"), _SIZED_CELL_KEYS)

        query_points = skew_safe_join(
            query_points, dense_cells.rows, _SIZED_CELL_KEYS, "left_semi"
        )
        edges = skew_safe_join(edges, dense_cells.rows, _SIZED_CELL_KEYS).distinct()
        sampled_edges = edges.filter(
            f"pmod(xxhash64(edge, size), n_edges) < {_SAMPLE_EDGE_COUNT}"
        )
        bounds = summarise(
            skew_safe_join(
                query_points, stage(sampled_edges).rows, _SIZED_CELL_KEYS, "left"
            ),
            ["x", "y"],
            bound=f"min(least(bound, {distance_to_edge('x', 'y', 'edge')} + 2 * {tolerance}))",
        )
        bounded_points = skew_safe_join(query_points.drop("bound"), bounds, ["x", "y"])
        query_points = _explode_to_subcells(
            bounded_points, "hypot(x - mid_x, y - mid_y) - bound"
        )
        edges = _explode_to_subcells(
            edges.drop("n_edges"), distance_to_edge("mid_x", "mid_y", "edge")
        )
    yield tiled_join(query_points, edges, _SIZED_CELL_KEYS)


def _explode_to_subcells(df: DataFrame, distance_to_centre: Sql) -> DataFrame:
    """Explode each row to the subcells of its cell whose circumscribed circle it intersects."""
    non_key_columns = [name for name in df.columns if name not in _SIZED_CELL_KEYS]
    subcells = df.selectExpr(
        "*", f"explode(sequence(0, {_PARTS**2 - 1})) AS part"
    ).selectExpr(
        *non_key_columns,
        f"size / {_PARTS} AS size",
        f"cx * {_PARTS} + part div {_PARTS} AS cx",
        f"cy * {_PARTS} + part % {_PARTS} AS cy",
    )
    with_centre = subcells.selectExpr(
        "*", *(f"(c{axis} + 0.5D) * size AS mid_{axis}" for axis in "xy")
    )
    return stage(
        with_centre.filter(f"{distance_to_centre} <= 0.71D * size").select(
            subcells.columns
        )
    ).rows
