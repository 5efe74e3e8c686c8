"""Conversion between well-known text (WKT) and vertices.

A vertex is a `struct<x, y, z>` of doubles, with a null `z` for 2D geometries. A line or ring is an
array of vertices.
"""

from kerbline.functions.sql import Sql, let, literal, matches

# The pattern only tokenizes numbers; the cast to double validates them.
# Possessive quantifiers keep matching iterative, so a line may have any number of vertices.
_NUMBER_PATTERN = r"[-+.0123456789eE]++"


def _shape_pattern(
    geometry_type: str, dimensions: int, extra_vertex_quantifier: str
) -> str:
    vertex = r"\s*+" + r"\s++".join([_NUMBER_PATTERN] * dimensions) + r"\s*+"
    return rf"\s*+(?i:{geometry_type}\s*+Z?+)\s*+\({vertex}(?:,{vertex}){extra_vertex_quantifier}\)\s*+"


def _parse_vertices(text: Sql, geometry_type: str, extra_vertex_quantifier: str) -> Sql:
    coordinate_text = f"substring_index(substring_index({text}, '(', -1), ')', 1)"
    tokens = f"regexp_extract_all({coordinate_text}, {literal(_NUMBER_PATTERN)}, 0)"
    numbers = f"try_cast({tokens} AS ARRAY<DOUBLE>)"
    # array_contains returns null, not false, if the array contains a null (an unparseable number).
    all_finite = "NOT array_contains(_n, double('inf')) AND NOT array_contains(_n, double('-inf'))"
    branches = []
    for dimensions, z in ((3, "_n[_i + 2]"), (2, "double(NULL)")):
        vertices = (
            f"transform(sequence(0, size(_n) - 1, {dimensions}),"
            f" _i -> named_struct('x', _n[_i], 'y', _n[_i + 1], 'z', {z}))"
        )
        parsed = let("_n", numbers, f"IF({all_finite}, {vertices}, NULL)")
        is_match = matches(
            text, _shape_pattern(geometry_type, dimensions, extra_vertex_quantifier)
        )
        branches.append(f"WHEN {is_match} THEN {parsed}")
    return f"CASE {' '.join(branches)} END"


def parse_line(text: Sql) -> Sql:
    """Parse a LINESTRING of two or more finite vertices, returning null for any other input."""
    return _parse_vertices(text, "LINESTRING", "++")


def parse_point(text: Sql) -> Sql:
    """Parse a POINT into a vertex, returning null for any other input."""
    return f"({_parse_vertices(text, 'POINT', '{0}')})[0]"


def parse_shape(text: Sql) -> Sql:
    """Parse a LINESTRING, or a POINT as two identical vertices; null for any other input."""
    point_as_line = let(
        "_point", parse_point(text), "IF(_point IS NULL, NULL, array(_point, _point))"
    )
    return f"coalesce({parse_line(text)}, {point_as_line})"


def vertex_count(text: Sql) -> Sql:
    """Count the vertices without parsing, assuming that the text is a LINESTRING."""
    return f"coalesce(octet_length({text}) - octet_length(replace({text}, ',', '')) + 1, 0)"


def _format_coordinates(vertex: Sql) -> Sql:
    return f"concat_ws(' ', string({vertex}.x), string({vertex}.y), string({vertex}.z))"


def point_wkt(vertex: Sql) -> Sql:
    """Format a vertex as a WKT POINT. Null input yields null."""
    text = f"concat(IF(_v.z IS NULL, 'POINT (', 'POINT Z ('), {_format_coordinates('_v')}, ')')"
    return let("_v", vertex, f"IF(_v.x IS NULL, NULL, {text})")


def multiline_wkt(lines: Sql) -> Sql:
    """Format one or more 2D lines as a WKT MULTILINESTRING."""
    vertices = f"array_join(transform(_line, _v -> {_format_coordinates('_v')}), ', ')"
    joined_lines = f"array_join(transform({lines}, _line -> {vertices}), '), (')"
    return f"concat('MULTILINESTRING ((', {joined_lines}, '))')"


def polygon_wkt(ring: Sql) -> Sql:
    """Format a closed ring as a WKT POLYGON. Null input yields null."""
    vertices = f"array_join(transform({ring}, _v -> {_format_coordinates('_v')}), ', ')"
    return f"concat(IF({ring}[0].z IS NULL, 'POLYGON ((', 'POLYGON Z (('), {vertices}, '))')"
