"""Tests for nearest-neighbour search, checked against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.kmeans_tree import KMeansTree
from kerbline.llm.neighbours import (
    build_indexes,
    calibrate_leaf_visits,
    nearest_neighbours,
)
from kerbline.scratch import stage
from tests.llm.corpora import frame


def make_vectors_df(spark, rows):
    return frame(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def exact_neighbours(points, query_id, k=10):
    distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
    return sorted((d, n) for n, d in enumerate(distances.tolist()) if n != query_id)[:k]


def clustered_points(n_points):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 12)) * 2
    return centres[rng.integers(40, size=n_points)] + rng.normal(size=(n_points, 12))


def test_best_bins_starts_at_assigned_leaf_and_visits_all_leaves():
    points = clustered_points(1000)
    tree = KMeansTree.fit(points, n_leaves=60, branching=4)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, assigned_leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == leaves


def test_calibrated_recall_generalizes_with_few_leaf_visits(spark):
    points = clustered_points(4000)
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    (index,) = build_indexes(vectors_df, sample_size=1500)
    result_df = nearest_neighbours(
        [index], vectors_df.filter("vec_id % 10 = 0"), calibration_queries=60
    )
    actual = {(row.query_id, row.score, row.vec_id) for row in result_df.collect()}
    expected = {
        (q, *neighbour)
        for q in range(0, 4000, 10)
        for neighbour in exact_neighbours(points, q)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert index.sizes.sum() == 4000
    leaf_visits = calibrate_leaf_visits(index, stage(index.rows), 10, 0.95, 60)
    assert leaf_visits < np.count_nonzero(index.sizes) / 5


def test_tasks_split_oversized_leaves_when_sample_is_small(spark):
    points = clustered_points(4000)
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    (index,) = build_indexes(vectors_df, sample_size=128)
    assert index.sizes.sum() == 4000 and np.count_nonzero(index.sizes) > 100
    result_df = nearest_neighbours(
        [index], vectors_df.filter("vec_id % 50 = 0")
    ).select("query_id", "vec_id")
    expected = {
        (q, vec_id)
        for q in range(0, 4000, 50)
        for _, vec_id in exact_neighbours(points, q)
    }
    assert len(expected & set(map(tuple, result_df.collect()))) >= 0.9 * len(expected)


def test_tiles_duplicate_vectors_and_breaks_ties_by_smallest_id(spark):
    points = clustered_points(600) + 1e6
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    indexes = build_indexes(vectors_df)
    actual = sorted(
        nearest_neighbours(indexes, queries_df, recall=1, tile_rows=16).collect()
    )
    expected = [
        (query_id, rank, vec_id, distance)
        for query_id in range(0, 600, 50)
        for rank, (distance, vec_id) in enumerate(exact_neighbours(points, query_id), 1)
    ]
    assert list(map(tuple, actual)) == expected


def test_handles_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [float("nan"), 1],
        [-float("inf"), 1],
        [1, 2, 3],
    ]
    valid_rows = [(1, [3, 0]), (2, [0, 4]), (2, [0, 4]), (2, [9, 9])]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1, 1])]
    )
    result_df = nearest_neighbours(build_indexes(vectors_df), vectors_df)
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


def test_searches_vectors_of_each_dimension_separately(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [1]), (2, [3]), (3, [6]), (4, [1, 1, 1]), (5, [1, 4, 5])]
    )
    actual = (
        nearest_neighbours(build_indexes(vectors_df), vectors_df, k=1)
        .drop("rank")
        .collect()
    )
    assert sorted(actual) == [
        (1, 2, 2.0),
        (2, 1, 2.0),
        (3, 2, 3.0),
        (4, 5, 5.0),
        (5, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert nearest_neighbours(build_indexes(vectors_df), vectors_df).collect() == []
