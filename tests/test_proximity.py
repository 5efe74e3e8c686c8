"""Test grid-based proximity searches against brute-force pairwise comparison."""

import math
import random
from itertools import combinations, combinations_with_replacement

import pytest

from kerbline.operators.clusters import cluster_points
from kerbline.operators.proximity import find_pairs_within_radius, find_nearest_lines
from kerbline.session import ROWS_PER_TASK
from tests.brute_force import connected_components
from tests.comparison import assert_same_rows

POINT_SCHEMA = "id long, x double, y double"
LINE_SCHEMA = "id long, line array<struct<x: double, y: double>>"


def numbered(coords) -> list[tuple]:
    return [(n, float(x), float(y)) for n, (x, y) in enumerate(coords)]


def test_pairs_within_radius_handle_cell_boundaries_and_coincident_points(
    spark, either_size
):
    rng = random.Random(1)
    coords = [(rng.randint(-28, 28) / 4, rng.randint(-28, 28) / 4) for _ in range(250)]
    points = numbered([*coords, *[(6, 6)] * 40, (1e300, 0), (1e300, 1), (-1e300, 0)])
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations(points, 2)
        if (distance := math.dist(a[1:], b[1:])) <= 1
    ]
    assert_same_rows(
        find_pairs_within_radius(
            spark.createDataFrame(points, POINT_SCHEMA), 1
        ).collect(),
        expected,
    )


def test_clustering_handles_sparse_points_and_dense_groups_near_radius_threshold(spark):
    rng = random.Random(2)
    coords = [(rng.uniform(-600, 0), rng.uniform(-600, 0)) for _ in range(400)]
    coords += [(1000 + 25 * step, 0) for step in range(30)] + [(3000, 3000)] * 80
    for origin, gap in ((5000, 25.05), (6000, 24.98)):
        for offset in (0, gap / math.sqrt(2)):
            positions = [rng.uniform(0, 15) for _ in range(150)]
            coords += [(origin + offset + t, origin - offset + t) for t in positions]
    points = numbered(rng.sample(coords, len(coords)))
    neighbor_pairs = [
        (a[0], b[0])
        for a, b in combinations_with_replacement(points, 2)
        if math.dist(a[1:], b[1:]) <= 25
    ]
    expected = [
        (n, min(group), len(group))
        for group in connected_components(neighbor_pairs)
        for n in group
    ]
    assert {150, 300} <= {size for _, _, size in expected}
    assert_same_rows(
        cluster_points(spark.createDataFrame(points, POINT_SCHEMA), 25).collect(),
        expected,
    )


def test_nearest_lines_handle_ties_duplicates_and_very_long_edges(spark, either_size):
    vertices_by_id = {
        9: [(0, 0), (100, 0)],
        8: [(100, 0), (100, 100)],
        7: [(500, 500), (500, 500)],
        6: [(-(2**40), 9000), (2**40, 9000)],
        **{20 + i: [(0, 0), (100, 0)] for i in range(50)},
    }
    lines_df = spark.createDataFrame(
        [
            (n, [(float(x), float(y)) for x, y in line])
            for n, line in vertices_by_id.items()
        ]
        + [(1, None)],
        LINE_SCHEMA,
    )
    points = numbered(
        [(40, -50), (40, -50.001), (103, -4), (503, 504), (77, 9010), (40, -50)]
    )
    actual = find_nearest_lines(
        spark.createDataFrame(points, POINT_SCHEMA), lines_df, 50, 1e-6
    ).collect()
    assert {(row.x, row.y): (row.id, row.distance) for row in actual} == {
        (40, -50): (9, 50),
        (103, -4): (8, 5),
        (503, 504): (7, 5),
        (77, 9010): (6, 10),
    }


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    normalized = (point - start) / (end - start)
    within_segment = 0 <= normalized.real <= 1
    return (
        abs(normalized.imag * (end - start))
        if within_segment
        else min(abs(point - start), abs(point - end))
    )


def test_nearest_lines_match_brute_force_in_dense_cell(spark, configure):
    configure({ROWS_PER_TASK: 900})
    rng = random.Random(3)

    def random_point(extent: float) -> complex:
        return complex(rng.uniform(-extent, extent), rng.uniform(-extent, extent))

    edges = [
        (start, start + random_point(4))
        for start in (random_point(15) for _ in range(400))
    ]
    edges += [(30 + 30j, 30 + 30j + random_point(3)) for _ in range(60)]
    points = [random_point(rng.choice([15, 70])) for _ in range(500)]
    points += [30 + 30j + random_point(0.002) for _ in range(60)]
    expected = {}
    for point in points:
        distances = [distance_to_segment(point, *edge) for edge in edges]
        if (min_distance := min(distances)) <= 50:
            nearest_id = next(
                n
                for n, distance in enumerate(distances)
                if distance - min_distance <= 1e-3
            )
            expected[point.real, point.imag] = (
                nearest_id,
                pytest.approx(min_distance, abs=1e-9),
            )

    lines_df = spark.createDataFrame(
        [(n, [(end.real, end.imag) for end in edge]) for n, edge in enumerate(edges)],
        LINE_SCHEMA,
    )
    points_df = spark.createDataFrame(
        numbered((point.real, point.imag) for point in points), POINT_SCHEMA
    )
    actual = find_nearest_lines(points_df, lines_df, 50, 1e-3).collect()
    assert {(row.x, row.y): (row.id, row.distance) for row in actual} == expected


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="radius"):
        find_pairs_within_radius(spark.createDataFrame([], POINT_SCHEMA), 0)
