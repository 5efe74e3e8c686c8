"""Find candidate pairs of intersecting edges in a long line without comparing all pairs.

Edges are bucketed by grid cell. A dense cell, such as the centre of a star, is split further into
runs of edges that are consecutive along the line. Pairs of runs whose projections onto some axis
don't overlap are pruned, and the rest are repartitioned across all tasks. There they are
subdivided recursively, and a pair of chunks is pruned as soon as a separating axis is found. As a
result, a star's edges are paired only with their nearest neighbours.
"""

from math import ceil

from pyspark.sql import DataFrame

from kerbline.functions.orientation import RELATIVE_ERROR_BOUND
from kerbline.functions.sql import Sql, all_of, let
from kerbline.operators.frames import summarise, with_column_evaluated_once
from kerbline.operators.grid import CELL_KEYS, explode_cells_along_edge
from kerbline.operators.skew import get_tiling_threshold
from kerbline.scratch import stage
from kerbline.session import shuffle_partitions

# In metres. Below this, rounding at map coordinates could put an edge in the wrong cell.
_MIN_CELL_SIZE = "0.001D"
# Multiplying by these is exact, so a projection is rounded once and can't separate touching runs.
_DIRECTIONS = ((1, 0), (0, 1), (1, 1), (1, -1), (2, 1), (1, 2), (2, -1), (1, -2))
# Runs are split into this many chunks per step, until they have at most this many edges.
_FAN_OUT = 8


def find_nearby_edge_pairs(
    lines: DataFrame, key: str, *passthrough_cols: str
) -> DataFrame:
    """Return the candidate pairs of intersecting edges in each line's `edges` column.

    Rows hold `key`, `passthrough_cols`, the indices `i` < `j` and the edges `a` and `b`. `key` must
    be unique in `lines`. Every pair that shares a point is included, possibly more than once.
    """
    line_cols = [key, *passthrough_cols]
    threshold = get_tiling_threshold(lines)
    cells = stage(
        _group_edges_by_cell(lines, line_cols),
        crowded=f"count_if(size(held) > {threshold})",
    )
    sparse_cells = cells.rows.filter(f"size(held) <= {threshold}")
    run_pairs = sparse_cells.selectExpr(*line_cols, "held", "held AS others")
    if cells.measures["crowded"]:
        dense_cells = cells.rows.filter(f"size(held) > {threshold}")
        run_pairs = run_pairs.unionByName(
            _refine_overlapping_runs(
                _find_overlapping_runs(dense_cells, line_cols, threshold),
                line_cols,
                threshold,
            )
        )
    pairs = run_pairs.selectExpr("*", "inline(held)").selectExpr(
        "*", "inline(others) AS (j, b)"
    )
    return pairs.filter("i < j").select(*line_cols, "i", "a", "j", "b")


def _group_edges_by_cell(lines: DataFrame, line_cols: list[str]) -> DataFrame:
    """Collect each cell's edges into `held`, keeping only cells with more than one edge.

    Cell width and height scale with the line's mean edge extent along each axis, so that the many
    long edges of a comb or zigzag get narrow cells.
    """

    def cell_size_expr(axis: str) -> Sql:
        total_extent = (
            f"aggregate(edges, 0D, (_sum, _e) -> _sum + abs(_e.{axis}2 - _e.{axis}1))"
        )
        return f"greatest(try_divide(3 * {total_extent}, size(edges)), {_MIN_CELL_SIZE}) AS {axis}"

    with_cell_size = with_column_evaluated_once(
        lines, "_cell", f"struct({cell_size_expr('x')}, {cell_size_expr('y')})"
    )
    scaled_coords = ", ".join(
        f"a.{c} / _cell.{c[0]} AS {c}" for c in ("x1", "y1", "x2", "y2")
    )
    edges = with_cell_size.selectExpr(
        *line_cols, "_cell", "posexplode(edges) AS (i, a)"
    )
    edge_cells = explode_cells_along_edge(
        edges.selectExpr("*", f"struct({scaled_coords}) AS edge"), "1D"
    )
    # A cell's list holds edges of a single line, so it is no larger than that line's own row.
    cells = summarise(
        edge_cells.select(*line_cols, *CELL_KEYS, "i", "a").repartition(
            line_cols[0], *CELL_KEYS
        ),
        [*line_cols, *CELL_KEYS],
        held="sort_array(collect_list(struct(i, a)))",
    )
    distinct_edges = "filter(held, (_e, _at) -> NOT get(held, _at - 1).i <=> _e.i)"
    multi_edge_cells = cells.filter("held[0].i < element_at(held, -1).i")
    return multi_edge_cells.selectExpr(
        *line_cols, *CELL_KEYS, f"{distinct_edges} AS held"
    )


def _find_overlapping_runs(
    cells: DataFrame, line_cols: list[str], run_size: int
) -> DataFrame:
    """Pair each cell's runs of `run_size` edges (`held`, `others`) whose projections all overlap."""
    join_keys = [line_cols[0], *CELL_KEYS]
    projections, overlap_conditions = [], []
    for n, (dx, dy) in enumerate(_DIRECTIONS):
        projected_ends = ", ".join(
            f"{dx} * _e.a.x{end} + {dy} * _e.a.y{end}" for end in (1, 2)
        )
        projections += [
            f"array_min(transform(held, _e -> least({projected_ends}))) AS low{n}",
            f"array_max(transform(held, _e -> greatest({projected_ends}))) AS high{n}",
        ]
        overlap_conditions += [
            f"shadow.low{n} <= other.high{n}",
            f"other.low{n} <= shadow.high{n}",
        ]
    runs = cells.selectExpr(
        *line_cols,
        *CELL_KEYS,
        f"posexplode({_pieces('held', run_size)}) AS (run, held)",
    )
    runs = stage(
        runs.selectExpr("*", f"struct({', '.join(projections)}) AS shadow")
    ).rows

    other_runs = runs.selectExpr(
        *join_keys, "run AS other_run", "shadow AS other", "held AS others"
    )
    pairs = runs.select(*join_keys, "run", "shadow").join(
        other_runs.drop("others"), join_keys
    )
    overlapping = pairs.filter(all_of(["run <= other_run", *overlap_conditions])).drop(
        "shadow", "other"
    )
    # Set the partition count explicitly, or AQE would coalesce the pairs due to their small size.
    repartitioned = overlapping.join(runs, [*join_keys, "run"]).repartition(
        shuffle_partitions(cells.sparkSession), *join_keys, "other_run"
    )
    return repartitioned.join(other_runs, [*join_keys, "other_run"]).select(
        *line_cols, "held", "others"
    )


def _pieces(run: Sql, chunk_size: int) -> Sql:
    return f"transform(sequence(1, size({run}), {chunk_size}), _at -> slice({run}, _at, {chunk_size}))"


def _refine_overlapping_runs(
    run_pairs: DataFrame, line_cols: list[str], run_size: int
) -> DataFrame:
    """Recursively split paired runs of `run_size` edges, keeping chunks that may still intersect."""
    scale = "array_max(transform(held || others, _e -> abs(_e.a.x1) + abs(_e.a.y1) + _e.a.reach))"
    # Written as differences so that an overflowed product never causes a pair to be pruned.
    outside_band = "array_max(_s) - _band.low < 0 OR _band.high - array_min(_s) < 0"
    is_separated = f"exists(bands, _band -> {let('_s', _project_onto_normal('_piece', '_band'), outside_band)})"
    may_intersect = (
        f"_piece -> IF(held[0].i < element_at(_piece, -1).i, NOT {is_separated}, false)"
    )
    run_pairs = with_column_evaluated_once(run_pairs, "scale", scale)
    passthrough_cols = [*line_cols, "scale"]
    while run_size > _FAN_OUT:
        run_size = ceil(run_size / _FAN_OUT)
        chunks = run_pairs.selectExpr(
            *passthrough_cols, "others", f"explode({_pieces('held', run_size)}) AS held"
        )
        run_pairs = with_column_evaluated_once(
            chunks, "bands", _bounding_bands("held", "scale")
        ).selectExpr(
            *passthrough_cols,
            "held",
            f"explode(filter({_pieces('others', run_size)}, {may_intersect})) AS others",
        )
    return run_pairs.drop("scale")


def _bounding_bands(run: Sql, scale: Sql) -> Sql:
    """Return SQL for the two bands that bound a run, parallel to its first and last edges.

    The bands are padded by more than the rounding error for coordinates up to `scale`.
    """
    end_edges = f"array({run}[0].a, element_at({run}, -1).a)"
    directions = f"transform({end_edges}, _a -> struct(_a.x2 - _a.x1 AS dx, _a.y2 - _a.y1 AS dy))"
    margin = f"((abs(_guide.dx) + abs(_guide.dy)) * {scale} * {RELATIVE_ERROR_BOUND} + 1e-300D)"
    band = f"""struct(_guide.dx AS dx, _guide.dy AS dy,
        array_min(_s) - {margin} AS low, array_max(_s) + {margin} AS high)"""
    return f"transform({directions}, _guide -> {let('_s', _project_onto_normal(run, '_guide'), band)})"


def _project_onto_normal(run: Sql, direction: Sql) -> Sql:
    """Return SQL that projects a run's edge endpoints onto the left normal of `direction`."""
    xs, ys = (f"{run}.a.{axis}1 || {run}.a.{axis}2" for axis in "xy")
    return (
        f"zip_with({xs}, {ys}, (_x, _y) -> {direction}.dx * _y - {direction}.dy * _x)"
    )
