"""Detect self-intersections in lines and close lines into polygons.

Geometric predicates are planar, and exact for the double-precision coordinates.
"""

from pyspark.sql import DataFrame

from kerbline.functions.edges import (
    edges_may_intersect,
    nonzero_length_edges,
    edges_intersect,
    edges_intersect_exact,
)
from kerbline.functions.lines import close_ring, endpoint_distance, ring_area
from kerbline.functions.sql import Sql, literal
from kerbline.functions.wkt import parse_line, polygon_wkt, vertex_count
from kerbline.operators.edge_pairs import find_nearby_edge_pairs
from kerbline.operators.frames import (
    first_per_key,
    repartition_small_input,
    summarise,
    with_column_evaluated_once,
)
from kerbline.scratch import stage

DEFAULT_RING_THRESHOLD = 1.0
MIN_RING_VERTICES = 4
# Up to this many vertices, comparing a line's edges within its row is cheaper than a shuffle.
SHORT_LINE_THRESHOLD = 96


def parse_lines(df: DataFrame) -> DataFrame:
    """Replace the `wkt` column with `line` (null if the WKT is not a line) and `size_hint`."""
    with_size_hint_df = repartition_small_input(df).selectExpr(
        "*", f"{vertex_count('wkt')} AS size_hint"
    )
    return with_column_evaluated_once(
        with_size_hint_df, "line", parse_line("wkt")
    ).drop("wkt")


def _are_adjacent_edges(index_offset: Sql) -> Sql:
    """Build a predicate that two edges, `index_offset` positions apart in a line, are adjacent."""
    return f"({index_offset} = 1 OR (is_closed AND {index_offset} = n_segments - 1))"


def with_self_intersections(
    lines_df: DataFrame, key_col: str, line_col: str
) -> DataFrame:
    """Add is_closed, n_segments, n_contacts and is_simple to the output of `parse_lines`.

    Zero-length edges are ignored. `n_contacts` counts pairs of edges that share a point or, if
    they are adjacent, more than one. Rows with the same `key_col` must be duplicates, and may or
    may not be deduplicated. The few long lines are staged separately so they are parsed only once.
    """

    def with_edges(df: DataFrame) -> DataFrame:
        return with_column_evaluated_once(
            df, "_edges", nonzero_length_edges(line_col)
        ).selectExpr(
            "*",
            f"{endpoint_distance(line_col)} = 0 AS is_closed",
            "array_size(_edges) AS n_segments",
        )

    later_edges = "slice(_edges, _i + 2, n_segments)"
    count_per_edge = f"size(filter({later_edges}, (_b, _j) -> {edges_intersect('_a', '_b', _are_adjacent_edges('_j + 1'))}))"
    count_per_line = f"aggregate(transform(_edges, (_a, _i) -> {count_per_edge}), 0L, (_sum, _n) -> _sum + _n)"
    # `size_hint` is available before parsing, so each branch parses only its own lines.
    short_lines_df = with_edges(lines_df.filter(f"size_hint <= {SHORT_LINE_THRESHOLD}"))
    counts_df = with_column_evaluated_once(short_lines_df, "n_contacts", count_per_line)
    staged = stage(
        first_per_key(
            lines_df.filter(f"size_hint > {SHORT_LINE_THRESHOLD}"), [key_col], key_col
        )
    )
    if staged.count:
        long_lines_df = with_edges(staged.rows)
        counts_df = counts_df.unionByName(
            long_lines_df.join(
                _count_long_line_intersections(long_lines_df, key_col), key_col, "left"
            )
        )
    return counts_df.selectExpr(
        *lines_df.columns,
        "is_closed",
        "n_segments",
        "coalesce(n_contacts, 0) AS n_contacts",
        "n_segments > 0 AND coalesce(n_contacts, 0) = 0 AS is_simple",
    )


def _count_long_line_intersections(lines_df: DataFrame, key_col: str) -> DataFrame:
    """Count the self-intersections of long lines, comparing only nearby edges."""
    edges_df = lines_df.selectExpr(
        key_col, "is_closed", "n_segments", "_edges AS edges"
    )
    pairs_df = find_nearby_edge_pairs(edges_df, *edges_df.columns[:-1])
    predicate_args = ("a", "b", _are_adjacent_edges("j - i"))
    checked_df = with_column_evaluated_once(
        pairs_df.filter(edges_may_intersect(*predicate_args)),
        "touches",
        edges_intersect_exact(*predicate_args),
    )
    return summarise(
        checked_df.filter("touches"), [key_col], n_contacts="count(DISTINCT i, j)"
    )


def close_rings(
    lines_df: DataFrame, key_col: str, ring_threshold: float = DEFAULT_RING_THRESHOLD
) -> DataFrame:
    """Add status, n_points, area and polygon_wkt to the output of `parse_lines`.

    A line can be closed if its endpoints are at most `ring_threshold` apart. The polygon columns
    are null unless the status is 'ok'. The other statuses are 'not_line', 'endpoints_too_far' and
    'not_valid' (too few vertices, or not simple).
    """
    is_closable = f"{endpoint_distance('line')} <= {literal(float(ring_threshold))}"
    rings_df = with_column_evaluated_once(
        lines_df, "ring", f"IF({is_closable}, {close_ring('line')}, NULL)"
    )
    validated_df = with_self_intersections(rings_df, key_col, "ring").selectExpr(
        "*",
        f"""CASE WHEN line IS NULL THEN 'not_line'
                 WHEN ring IS NULL THEN 'endpoints_too_far'
                 WHEN size(ring) < {MIN_RING_VERTICES} OR NOT is_simple THEN 'not_valid'
                 ELSE 'ok' END AS status""",
    )
    polygon_columns = {
        "n_points": "size(ring)",
        "area": ring_area("ring"),
        "polygon_wkt": polygon_wkt("ring"),
    }
    return validated_df.selectExpr(
        *lines_df.columns,
        "status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in polygon_columns.items()
        ),
    )
