"""Operations on edges: planar line segments represented as `struct<x1, y1, x2, y2>`."""

from kerbline.functions.orientation import RELATIVE_ERROR_BOUND, cross_products, side
from kerbline.functions.sql import Sql, let, literal


def _build_edges(line: Sql, with_box: bool) -> Sql:
    a, b = f"{line}[_i - 1]", f"{line}[_i]"
    fields = [f"'x1', {a}.x, 'y1', {a}.y, 'x2', {b}.x, 'y2', {b}.y"]
    if with_box:
        fields += [
            f"'{bound}_{axis}', IF({a}.{axis} {op} {b}.{axis}, {a}.{axis}, {b}.{axis})"
            for bound, op in (("min", "<"), ("max", ">"))
            for axis in "xy"
        ]
        fields.append(f"'reach', abs({b}.x - {a}.x) + abs({b}.y - {a}.y)")
    edge = f"named_struct({', '.join(fields)})"
    return f"transform(sequence(1, array_size({line}) - 1), _i -> {edge})"


def line_edges(line: Sql) -> Sql:
    """Return the edges between a line's consecutive vertices."""
    return _build_edges(line, with_box=False)


def edges_with_bbox(line: Sql) -> Sql:
    """Return a line's edges with bounding box and `reach` (L1 length), for `edges_intersect`."""
    return _build_edges(line, with_box=True)


def nonzero_length_edges(line: Sql) -> Sql:
    """Return `edges_with_bbox` excluding zero-length edges."""
    return f"filter({edges_with_bbox(line)}, _e -> _e.reach > 0)"


def _axis_delta(edge: Sql, axis: str) -> Sql:
    return f"({edge}.{axis}2 - {edge}.{axis}1)"


def edge_extent(edge: Sql) -> Sql:
    """Return the length of the longer side of the edge's bounding box."""
    return f"greatest(abs({_axis_delta(edge, 'x')}), abs({_axis_delta(edge, 'y')}))"


def _short_circuit_and(conditions: list[Sql]) -> Sql:
    """Combine conditions with right-nested ANDs so evaluation stops at the first false one."""
    return (
        "("
        + " AND (".join(f"({condition})" for condition in conditions)
        + ")" * len(conditions)
    )


def _bbox_overlap_conditions(a: Sql, b: Sql) -> list[Sql]:
    return [
        f"{p}.min_{axis} <= {q}.max_{axis}"
        for axis in "xy"
        for p, q in ((a, b), (b, a))
    ]


def bboxes_intersect(a: Sql, b: Sql) -> Sql:
    """Check whether two bounding boxes, or those of two `edges_with_bbox` edges, intersect."""
    return _short_circuit_and(_bbox_overlap_conditions(a, b))


def _may_straddle(a: Sql, b: Sql) -> Sql:
    """Check whether `b` may straddle the line through `a`, given that their bounding boxes overlap.

    A determinant within its floating-point error bound is rounded to 0.
    """
    error_bound = f"({RELATIVE_ERROR_BOUND} * pow({a}.reach + {b}.reach, 2) + 1e-300D)"
    determinants = (
        " - ".join(cross_products(a, f"{b}.x{end}", f"{b}.y{end}")) for end in (1, 2)
    )
    return (
        " * ".join(f"rint(({det}) / {error_bound})" for det in determinants) + " <= 0"
    )


def _prefilter_conditions(a: Sql, b: Sql, adjacent: Sql) -> list[Sql]:
    opposite_directions = " AND ".join(
        f"signum({_axis_delta(a, axis)}) = -signum({_axis_delta(b, axis)})"
        for axis in "xy"
    )
    straddle_checks = [_may_straddle(a, b), _may_straddle(b, a)]
    return [
        *_bbox_overlap_conditions(a, b),
        f"NOT {adjacent} OR {opposite_directions}",
        *straddle_checks,
    ]


def edges_may_intersect(a: Sql, b: Sql, adjacent: Sql = "false") -> Sql:
    """Apply the cheap prefilter of `edges_intersect`: rejects most pairs, no false negatives."""
    return _short_circuit_and(_prefilter_conditions(a, b, adjacent))


def edges_intersect_exact(a: Sql, b: Sql, adjacent: Sql = "false") -> Sql:
    """Apply the exact test of `edges_intersect` to edges that passed `edges_may_intersect`."""
    endpoints = ", ".join(
        f"named_struct('edge', {p}, 'x', {q}.x{end}, 'y', {q}.y{end})"
        for p, q in ((a, b), (b, a))
        for end in (1, 2)
    )
    sides = f"transform(array({endpoints}), _end -> {side('_end.edge', '_end.x', '_end.y')})"
    collinear = "_s[0] = 0 AND _s[1] = 0"
    straddling = "_s[0] * _s[1] <= 0 AND _s[2] * _s[3] <= 0"
    return let("_s", sides, f"IF({adjacent}, {collinear}, {straddling})")


def edges_intersect(a: Sql, b: Sql, adjacent: Sql = "false") -> Sql:
    """Check whether two `edges_with_bbox` edges intersect.

    If they are `adjacent`, their shared endpoint alone does not count as an intersection.
    """
    return _short_circuit_and(
        [*_prefilter_conditions(a, b, adjacent), edges_intersect_exact(a, b, adjacent)]
    )


def ring_contains_point(edges: Sql, x: Sql, y: Sql) -> Sql:
    """Check whether a ring contains a point by ray casting. The point must not be on the ring."""
    crosses_ray = f"(_e.y1 > {y}) != (_e.y2 > {y}) AND {side('_e', x, y)} = signum({_axis_delta('_e', 'y')})"
    return f"(size(filter({edges}, _e -> {crosses_ray})) % 2 = 1)"


def _projection_fraction(x: Sql, y: Sql, edge: Sql) -> Sql:
    """Return the position of a point's projection along the edge, clamped to [0, 1]."""
    dx = _axis_delta(edge, "x")
    dy = _axis_delta(edge, "y")
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    length_sq = f"({dx} * {dx} + {dy} * {dy})"
    return f"IF({length_sq} > 0, least(greatest(({px} * {dx} + {py} * {dy}) / {length_sq}, 0), 1), 0)"


def distance_to_edge(x: Sql, y: Sql, edge: Sql) -> Sql:
    """Return the minimum distance from a point to the edge."""
    dx = _axis_delta(edge, "x")
    dy = _axis_delta(edge, "y")
    fraction = _projection_fraction(x, y, edge)
    return f"hypot(({x} - {edge}.x1) - {fraction} * {dx}, ({y} - {edge}.y1) - {fraction} * {dy})"


def line_locate_point(x: Sql, y: Sql, line: Sql, tolerance: float) -> Sql:
    """Return the location on the line closest to a point, as a fraction of the line's length.

    A zero-length line gives 0. If several edges are within `tolerance` of the minimum distance,
    the first is used.
    """
    length = f"hypot({_axis_delta('_e', 'x')}, {_axis_delta('_e', 'y')})"
    edge_metrics = f"struct({distance_to_edge(x, y, '_e')} gap, {_projection_fraction(x, y, '_e')} foot, {length} length)"
    is_nearest = f"transform(_steps, _s -> _s.gap - _least <= {literal(tolerance)})"
    nearest_index = let(
        "_least",
        "array_min(_steps.gap)",
        f"int(array_position({is_nearest}, true)) - 1",
    )
    preceding_length, total_length = (
        f"aggregate({lengths}, 0D, (_sum, _m) -> _sum + _m)"
        for lengths in ("slice(_steps.length, 1, _at)", "_steps.length")
    )
    fraction = f"nvl(try_divide({preceding_length} + _steps[_at].foot * _steps[_at].length, {total_length}), 0)"
    return let(
        "_steps",
        f"transform({line_edges(line)}, _e -> {edge_metrics})",
        let("_at", nearest_index, fraction),
    )
