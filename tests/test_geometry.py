"""Tests for line conversions, checked against worked examples and exact arithmetic."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from kerbline.functions.edges import nonzero_length_edges
from kerbline.functions.orientation import side
from kerbline.functions.wkt import parse_point
from kerbline.operators.edge_pairs import find_nearby_edge_pairs
from kerbline.operators.rings import parse_lines
from kerbline.plans import geometry
from kerbline.session import ROWS_PER_TASK
from kerbline.sources.tables import read_table
from tests.builders import make_delivery, read_parquet_rows
from tests.comparison import assert_same_rows


@pytest.fixture
def lines(tables):
    def write_lines(*bodies: str) -> str:
        rows = [
            {"geom_id": n, "wkt": f"LINESTRING ({body})"}
            for n, body in enumerate(bodies)
        ]
        return tables(survey_lines=rows)

    return write_lines


def text_of(vertices) -> str:
    return ", ".join(f"{x} {y}" for x, y in vertices)


def test_lines_to_points_returns_one_point_per_method(spark, lines):
    points_df = geometry.lines_to_points(spark, lines("0 0 10, 6 0 16, 6 2 0")).drop(
        "geom_id"
    )
    expected = [
        ("geographical_center", 3.75, 0.25, None),
        ("center_point", 4.0, 0.0, 14.0),
        ("start_point", 0.0, 0.0, 10.0),
        ("end_point", 6.0, 2.0, 0.0),
    ]
    assert_same_rows(points_df.collect(), expected)


def test_center_point_uses_first_position_at_half_length(spark, lines):
    data_dir = lines("0 0 1, 1 0 2, 1 0 9, 2 0 9", "5 5 3, 5 5 4")
    points_df = geometry.lines_to_points(
        spark, data_dir, methods=("center_point",)
    ).drop("method")
    assert_same_rows(points_df.collect(), [(0, 1.0, 0.0, 2.0), (1, 5.0, 5.0, 3.0)])


def test_logs_unknown_methods_and_non_line_geometries(spark, lines, caplog):
    points_df = geometry.lines_to_points(
        spark, lines("0 0, 1 1", "0 0"), methods=("middle",)
    )
    assert [row[1:] for row in points_df.collect()] == [
        ("middle", None, None, None)
    ] * 2
    assert "Unknown method 'middle'" in caplog.text
    assert "1 of 2 geometries are not lines" in caplog.text


@pytest.mark.parametrize("method", ["geographical_center", "center_point"])
def test_point_wkt_round_trips(spark, unruly_dir, method):
    wkt_df = geometry.line_point_geometries(spark, unruly_dir, method=method)
    parsed_df = wkt_df.selectExpr("geom_id", f"{parse_point('point_wkt')} AS p")
    points_df = geometry.lines_to_points(spark, unruly_dir, methods=(method,)).drop(
        "method"
    )
    assert set(parsed_df.select("geom_id", "p.*").collect()) == set(points_df.collect())


def test_lines_to_polygons_validates_rings(spark, lines):
    cases = {
        "0 0, 4 0, 4 3, 0 1": ("ok", 5, 8.0),
        "0 0, 4 0, 4 3, 0 1.001": ("endpoints_too_far", None, None),
        "0 0 1, 4 0 1, 4 3 1, 0 0 1": ("ok", 4, 6.0),
        "0 0 1, 4 0 1, 4 3 1, 0 0 2": ("ok", 5, 6.0),
        "0 0, 4 0, 4 0, 4 3, 0 0": ("ok", 5, 6.0),
        "0 0, 4 4, 4 0, 0 4, 0 0": ("not_valid", None, None),
        "0 0, 4 0, 4 4, 2 0, 0 4, 0 0": ("not_valid", None, None),
        "0 0, 4 0, 2 0, 0 0": ("not_valid", None, None),
        "0 0, 1 0": ("not_valid", None, None),
        "1 1, 1 1, 1 1, 1 1": ("not_valid", None, None),
        "1 1": ("not_line", None, None),
    }
    rows = sorted(geometry.lines_to_polygons(spark, lines(*cases)).collect())
    assert [row[1:4] for row in rows] == list(cases.values())
    assert (
        rows[2].polygon_wkt
        == "POLYGON Z ((0.0 0.0 1.0, 4.0 0.0 1.0, 4.0 3.0 1.0, 0.0 0.0 1.0))"
    )


def test_ring_threshold_is_configurable(spark, lines):
    data_dir = lines("0 0, 4 0, 4 3, 0 0.7")
    ring = geometry.lines_to_polygons(spark, data_dir, ring_threshold=0.5).first()
    assert ring.status == "endpoints_too_far"


def count_intersections(first, second) -> float:
    """Return the exact number of points two segments share: 0, 1 or infinity."""
    (p, p_end), (q, q_end) = first, second
    r, s, offset = (
        [b[0] - a[0], b[1] - a[1]] for a, b in ((p, p_end), (q, q_end), (p, q))
    )

    def cross(u, v):
        return u[0] * v[1] - u[1] * v[0]

    def project(u):
        return Fraction(u[0] * r[0] + u[1] * r[1], r[0] ** 2 + r[1] ** 2)

    if cross(r, s):
        return all(0 <= Fraction(cross(offset, u), cross(r, s)) <= 1 for u in (r, s))
    if cross(offset, r):
        return 0
    low, high = sorted([project(offset), project(offset) + project(s)])
    overlap = min(high, 1) - max(low, 0)
    return math.inf if overlap > 0 else overlap == 0


def count_self_intersections(vertices) -> int:
    segments = [(a, b) for a, b in pairwise(vertices) if a != b]
    adjacent_offsets = {1, len(segments) - 1} if vertices[0] == vertices[-1] else {1}
    return sum(
        count_intersections(a, b) > (j - i in adjacent_offsets)
        for (i, a), (j, b) in combinations(enumerate(segments), 2)
    )


def test_self_intersections_of_short_and_long_lines_match_exact_arithmetic(
    spark, lines
):
    rng, walks = random.Random(3), []
    for size in [*(rng.randint(2, 9) for _ in range(150)), 95, 96, 97, 250, 400]:
        walk = [(300_000, 6_500_000)]
        while len(walk) < size:
            max_step = rng.choice([1, 1, 1, 2, 2, 40 if size > 9 else 1])
            walk.append(
                tuple(value + rng.randint(-max_step, max_step) for value in walk[-1])
            )
        walks += [walk, walk[::-1], [*walk, walk[0]]]
    rows = sorted(
        geometry.line_simplicity(spark, lines(*map(text_of, walks))).collect()
    )
    assert [row.n_contacts for row in rows] == [
        count_self_intersections(walk) for walk in walks
    ]


def test_large_ring_is_fully_validated(spark, lines):
    angles = [2 * math.pi * step / 30_000 for step in range(30_000)]
    circle = [(1000 * math.cos(angle), 1000 * math.sin(angle)) for angle in angles]
    self_intersecting = [*circle[:-3], circle[-2], circle[-3], circle[-1]]
    data_dir = lines(text_of(circle), text_of(self_intersecting))
    valid_row, invalid_row = sorted(
        geometry.lines_to_polygons(spark, data_dir).collect()
    )
    assert (valid_row.n_points, valid_row.area) == (
        30_001,
        pytest.approx(math.pi * 1e6),
    )
    assert invalid_row.status == "not_valid"


def test_counts_all_intersections_in_dense_zigzag_of_long_edges(spark, lines):
    zigzag = [
        (300_000 + step / 64, 6_500_000 + 500 * (step % 2)) for step in range(20_000)
    ]
    crossed_zigzag = [*zigzag, (300_400, 6_500_250), (299_999, 6_500_250)]
    zero_length_line = [(5, 5)] * 200
    data_dir = lines(*map(text_of, [zigzag, crossed_zigzag, zero_length_line]))
    rows = sorted(geometry.line_simplicity(spark, data_dir).collect())
    assert [row[2:] for row in rows] == [
        (19_999, 0, True),
        (20_001, 19_999, False),
        (0, 0, False),
    ]


def star_vertices(n_spikes: int) -> list[tuple[float, float]]:
    angles = (math.pi * step / n_spikes for step in range(2 * n_spikes))
    polar = zip([1000, 0.5] * n_spikes, angles)
    return [
        (300_100 + r * math.cos(angle), 6_500_100 + r * math.sin(angle))
        for r, angle in polar
    ]


def test_counts_intersections_in_large_star_without_comparing_all_edge_pairs(
    spark, lines
):
    star = star_vertices(10_000)
    # Swapping two adjacent tips makes three pairs of their four edges intersect.
    for i in range(100, 20_000, 1_000):
        star[i], star[i + 2] = star[i + 2], star[i]
    assert (
        count_self_intersections(
            [tuple(map(Fraction, vertex)) for vertex in star[90:110]]
        )
        == 3
    )
    data_dir = lines(text_of([*star, star[0]]))
    assert geometry.line_simplicity(spark, data_dir).first()[1:] == (
        True,
        20_000,
        60,
        False,
    )

    parsed_df = parse_lines(read_table(spark, data_dir, "survey_lines"))
    edges_df = parsed_df.selectExpr(
        "geom_id", f"{nonzero_length_edges('line')} AS edges"
    )
    assert find_nearby_edge_pairs(edges_df, "geom_id").count() < 25 * 20_000


@pytest.mark.parametrize("rows_per_task", [100, 5_000])
def test_splitting_dense_cells_preserves_all_intersections(
    spark, lines, configure, rows_per_task
):
    configure({ROWS_PER_TASK: rows_per_task})
    rng = random.Random(4)
    crossed_star = star_vertices(90)
    for i in rng.sample(range(0, 160, 2), 6):
        j = i + 2 * rng.randint(1, 9)
        crossed_star[i], crossed_star[j] = crossed_star[j], crossed_star[i]
    tips = [(round(x), round(y)) for x, y in star_vertices(80)[::2]]
    radial_walk = [vertex for tip in tips for vertex in (tip, (300_100, 6_500_100))]
    collinear_walk = [
        (300_000 + 3 * n, 6_500_000 + 7 * n) for n in rng.sample(range(200), 150)
    ]
    random_walk = [(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(150)]
    walks = [crossed_star, radial_walk, collinear_walk, random_walk]
    rows = sorted(
        geometry.line_simplicity(spark, lines(*map(text_of, walks))).collect()
    )
    expected = [
        count_self_intersections([tuple(map(Fraction, vertex)) for vertex in walk])
        for walk in walks
    ]
    assert [row.n_contacts for row in rows] == expected


def nearly_collinear_points(
    rng: random.Random, origin: tuple[float, float]
) -> list[tuple[float, float]]:
    """Return two endpoints and a point that lies on their segment up to rounding error."""
    a, b = (
        [coord + rng.uniform(-1, 1) * 10 ** rng.randint(0, 6) for coord in origin]
        for _ in "ab"
    )
    fraction = rng.choice([0.5, 0.25, rng.random()])
    return [tuple(a), tuple(b), tuple(p + fraction * (q - p) for p, q in zip(a, b))]


def test_orientation_of_nearly_collinear_points_matches_exact_arithmetic(spark):
    rng = random.Random(8)
    cases = [
        nearly_collinear_points(rng, origin)
        for origin in [(0, 0), (300_000, 6_500_000)] * 600
    ]

    def orientation(points, numeric_type) -> int:
        (ax, ay), (bx, by), (x, y) = (map(numeric_type, point) for point in points)
        determinant = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return (determinant > 0) - (determinant < 0)

    expected = [orientation(case, Fraction) for case in cases]
    assert set(expected) == {-1, 0, 1} and expected != [
        orientation(case, float) for case in cases
    ]
    schema = (
        "edge struct<x1 double, y1 double, x2 double, y2 double>, x double, y double"
    )
    df = spark.createDataFrame([(a + b, *point) for a, b, point in cases], schema)
    assert [
        row[0] for row in df.selectExpr(side("edge", "x", "y")).collect()
    ] == expected


def test_vertex_very_close_to_edge_is_not_treated_as_on_it(spark, lines):
    # With consecutive Fibonacci numbers as offsets, the determinant is one unit in the last place.
    fibonacci, unit = [1, 1], 2**-30
    while len(fibonacci) < 58:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    points, walks = [
        (300_000 + x * unit, 6_500_000 + y * unit) for y, x in pairwise(fibonacci)
    ], []
    for n in range(52, 58):
        end, near_vertex = points[n - 1], points[n - 2]
        short_walk = [(300_000, 6_500_000), end, (end[0], end[1] + 50), near_vertex]
        walks += [
            short_walk,
            [(299_800 + x, 6_500_000) for x in range(120)] + short_walk,
        ]
    rows = sorted(
        geometry.line_simplicity(spark, lines(*map(text_of, walks))).collect()
    )
    expected = [
        count_self_intersections([tuple(map(Fraction, vertex)) for vertex in walk])
        for walk in walks
    ]
    assert [row.n_contacts for row in rows] == expected and set(expected) == {0, 1}


def test_objects_in_outlines_classifies_inside_and_border(spark, tables, out):
    outlines = {
        1: "LINESTRING (0 0, 10 0, 10 10, 6 10, 6 4, 4 4, 4 10, 0 10, 0 0.5)",
        2: "LINESTRING (-9000 -9000, 9000 -9000, 9000 3, -9000 3, -9000 -9000)",
        3: "LINESTRING (0 0, 10 10, 10 0, 0 10, 0 0)",
        4: "LINESTRING (0 0, 10 0, 10 10, 0 2)",
        5: "POINT (1 1)",
    }
    geometries = {
        10: "POINT (2 4)",
        11: "POINT (5 7)",
        12: "POINT Z (10 5 1)",
        13: "LINESTRING (-5000 8, 5000 8)",
        14: "LINESTRING (1 1, 9 2)",
        15: "LINESTRING (-1 4, -1 11, 11 11, 11 3)",
        16: "POLYGON ((1 1, 2 1, 2 2, 1 1))",
    }
    objects = [
        make_delivery(n, n, geometri={"wkt": wkt}) for n, wkt in geometries.items()
    ]
    interior_point = {"wkt": "POINT (1 9)"}
    objects += [
        make_delivery(
            17, 17, geometri={"wkt": "POINT (1"}, lokasjon={"geometri": interior_point}
        ),
        make_delivery(
            18, 18, geometri=interior_point, metadata={"sluttdato": "2020-01-01"}
        ),
    ]
    survey_rows = [{"geom_id": n, "wkt": wkt} for n, wkt in outlines.items()] * 2
    result_df = geometry.objects_in_outlines(
        spark, tables(survey_lines=survey_rows, road_objects=objects), str(out)
    )
    assert sorted(result_df.drop("type_id").collect()) == [
        (1, 10, "inside"),
        (1, 12, "border"),
        (1, 13, "border"),
        (1, 14, "inside"),
        (1, 17, "inside"),
        (2, 14, "inside"),
        (2, 15, "border"),
    ]
    reasons = sorted(
        tuple(row.values()) for row in read_parquet_rows(out / "not_converted")
    )
    assert reasons == [(3, "not_valid"), (4, "endpoints_too_far"), (5, "not_line")]
