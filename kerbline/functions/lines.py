"""Planar measurements of lines, and points and rings derived from them.

`line` and `ring` arguments name a column of vertex arrays (see `wkt`). Null input yields null.
"""

from collections.abc import Callable

from kerbline.functions.sql import Sql, let


def distance(a: Sql, b: Sql) -> Sql:
    """Return the planar distance between two vertices."""
    return f"hypot({b}.x - {a}.x, {b}.y - {a}.y)"


def _aggregate_segments(
    line: Sql, initial: Sql, merge: Sql, finish: Sql = "_sum"
) -> Sql:
    """Fold over the segments; `merge` can use the accumulator `_sum` and end vertex index `_i`."""
    indices = f"sequence(1, array_size({line}) - 1)"
    return f"aggregate({indices}, {initial}, (_sum, _i) -> {merge}, _sum -> {finish})"


def _segment_length(line: Sql, index: Sql = "_i") -> Sql:
    return distance(f"{line}[{index} - 1]", f"{line}[{index}]")


def length(line: Sql) -> Sql:
    """Return the sum of the planar distances between consecutive vertices."""
    return _aggregate_segments(line, "0D", f"_sum + {_segment_length(line)}")


def start_point(line: Sql) -> Sql:
    """Return the first vertex."""
    return f"{line}[0]"


def end_point(line: Sql) -> Sql:
    """Return the last vertex."""
    return f"element_at({line}, -1)"


def endpoint_distance(line: Sql) -> Sql:
    """Return the planar distance between the line's endpoints."""
    return distance(start_point(line), end_point(line))


def centroid(line: Sql) -> Sql:
    """Return the length-weighted mean of the segment midpoints, with a null `z`.

    Summing offsets from the first vertex preserves precision for large map coordinates and puts
    the centroid of a zero-length line at that vertex.
    """

    def weighted_sum(axis: str) -> Sql:
        midpoint = f"({line}[_i - 1].{axis} + {line}[_i].{axis}) / 2"
        return f"_sum.{axis} + _step * ({midpoint} - {line}[0].{axis})"

    def weighted_mean(axis: str) -> Sql:
        return f"{line}[0].{axis} + IF(_sum.weight > 0, _sum.{axis} / _sum.weight, 0)"

    merge = f"named_struct('weight', _sum.weight + _step, 'x', {weighted_sum('x')}, 'y', {weighted_sum('y')})"
    return _aggregate_segments(
        line,
        "named_struct('weight', 0D, 'x', 0D, 'y', 0D)",
        let("_step", _segment_length(line), merge),
        f"named_struct('x', {weighted_mean('x')}, 'y', {weighted_mean('y')}, 'z', double(NULL))",
    )


def midpoint(line: Sql) -> Sql:
    """Return the first point at half the line's length, with `z` interpolated."""
    cumulative_length = f"_sum.walked + {_segment_length(line)}"
    merge = (
        f"IF(_sum.step = _i AND {cumulative_length} < _half,"
        f" named_struct('step', _i + 1, 'walked', {cumulative_length}), _sum)"
    )
    seg_start = f"{line}[_sum.step - 1]"
    seg_end = f"{line}[_sum.step]"
    fraction = (
        f"IF(_half > 0, (_half - _sum.walked) / {distance(seg_start, seg_end)}, 0)"
    )
    coordinates = ", ".join(
        f"'{axis}', {seg_start}.{axis} + _share * ({seg_end}.{axis} - {seg_start}.{axis})"
        for axis in "xyz"
    )
    point = _aggregate_segments(
        line,
        "named_struct('step', 1, 'walked', 0D)",
        merge,
        let("_share", fraction, f"named_struct({coordinates})"),
    )
    return let("_half", f"{length(line)} / 2", point)


def _interpolate_point(line: Sql, metres: Sql, comparison_op: str) -> Sql:
    """Return `x` and `y` at a distance along the line, and their segment's index as `step`.

    At a vertex, a `comparison_op` of '<' selects the preceding segment and '<=' the following one.
    """
    cumulative_length = f"_sum.walked + {_segment_length(line)}"
    should_advance = f"_sum.step = _i AND _i < size({line}) - 1 AND {cumulative_length} {comparison_op} {metres}"
    seg_start = f"{line}[_sum.step - 1]"
    seg_end = f"{line}[_sum.step]"
    fraction = f"({metres} - _sum.walked) / _step"
    coordinates = ", ".join(
        f"IF(_sum.walked + _step <= {metres}, {seg_end}.{axis},"
        f" {seg_start}.{axis} + {fraction} * ({seg_end}.{axis} - {seg_start}.{axis})) AS {axis}"
        for axis in "xy"
    )
    return _aggregate_segments(
        line,
        "named_struct('step', 1, 'walked', 0D)",
        f"IF({should_advance}, named_struct('step', _i + 1, 'walked', {cumulative_length}), _sum)",
        let(
            "_step",
            distance(seg_start, seg_end),
            f"struct(_sum.step AS step, {coordinates})",
        ),
    )


def line_substring(line: Sql, start: Sql, end: Sql) -> Sql:
    """Return the 2D part of a line between two length fractions, including interior vertices."""

    def to_2d(vertex: Sql) -> Sql:
        return f"named_struct('x', {vertex}.x, 'y', {vertex}.y, 'z', double(NULL))"

    first_point = _interpolate_point(line, f"(({start}) * _whole)", "<=")
    last_point = _interpolate_point(line, f"(({end}) * _whole)", "<")
    interior = (
        f"slice({line}, _ends[0].step + 1, greatest(_ends[1].step - _ends[0].step, 0))"
    )
    parts = [
        f"array({to_2d('_ends[0]')})",
        f"transform({interior}, _v -> {to_2d('_v')})",
    ]
    vertices = f"concat({', '.join(parts)}, array({to_2d('_ends[1]')}))"
    return let(
        "_whole",
        length(line),
        let("_ends", f"array({first_point}, {last_point})", vertices),
    )


# Methods for reducing a line to a single point, keyed by their user-facing names.
POINT_METHODS: dict[str, Callable[[Sql], Sql]] = {
    "geographical_center": centroid,
    "center_point": midpoint,
    "start_point": start_point,
    "end_point": end_point,
}


def close_ring(line: Sql) -> Sql:
    """Append the first vertex to the line unless the last vertex equals it, including `z`."""
    first = start_point(line)
    return f"IF({first} <=> {end_point(line)}, {line}, concat({line}, array({first})))"


def ring_area(ring: Sql) -> Sql:
    """Return a closed ring's unsigned planar area (shoelace formula about its first vertex)."""
    origin = f"{ring}[0]"
    a = f"{ring}[_i - 1]"
    b = f"{ring}[_i]"
    cross_product = f"({a}.x - {origin}.x) * ({b}.y - {origin}.y) - ({b}.x - {origin}.x) * ({a}.y - {origin}.y)"
    return _aggregate_segments(ring, "0D", f"_sum + ({cross_product})", "abs(_sum) / 2")
