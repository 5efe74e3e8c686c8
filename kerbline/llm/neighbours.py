"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

Each vector is assigned to one leaf, and queries visit leaves in best-bin-first order. The number of
leaf visits is calibrated empirically: it is increased until a sample of the queries reaches the
target recall.
"""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kerbline.llm.arrays import iter_groups, sizes_to_offsets, run_start_mask
from kerbline.llm.frames import (
    repartition_by_tile,
    discard,
    broadcast_if_small,
    apply_per_group,
    materialize,
    task_count,
    assign_tiles,
)
from kerbline.llm.kmeans_tree import KMeansTree, squared_distances
from kerbline.operators.frames import first_per_key, summarise, union
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, vec_id long, score double, leaf long"
_PAIRS_PER_BATCH = 2**20
_VISIT_GROWTH_FACTOR = 1.1
_QUERIES_PER_TASK = 10_000
# Minimum training vectors per leaf, and maximum total number of values across all leaf centroids.
_SAMPLES_PER_LEAF, _MOST_CENTRE_VALUES = 8, 2**23


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed `rows` (`vec_id`, `vector`, `leaf`) and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


def build_indexes(
    vectors: DataFrame, sample_size: int = 2**15, branching: int = 16
) -> list[VectorIndex]:
    """Index `vectors` (`vec_id`, `embedding`), using about 2 * sqrt(n) leaves for n vectors.

    Vectors of different dimensions are not comparable, so each dimension gets its own index. Its
    tree is fitted on at most `sample_size` vectors, chosen by a hash of the id. If that is too few
    for the target leaf count, tasks split each leaf further, using up to about `sample_size` of
    that leaf's vectors.

    A row is skipped if its id or vector is null, or if the vector is zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. Other
    columns are ignored, and empty input returns one empty index.
    """
    if sample_size < 1 or branching < 2:
        raise ValueError("sample_size must be at least 1, and branching at least 2")
    valid_vectors = materialize(
        _clean_vectors(vectors), least="min(size(vector))", most="max(size(vector))"
    )
    dimension_counts = [(valid_vectors.measures["most"] or 0, valid_vectors.count)]
    if valid_vectors.measures["least"] != valid_vectors.measures["most"]:
        dimension_counts = (
            valid_vectors.rows.selectExpr("size(vector) AS n")
            .groupBy("n")
            .count()
            .collect()
        )
    indexes = [
        _build_index(
            valid_vectors.rows.filter(f"size(vector) = {dimension}"),
            n_rows,
            sample_size,
            branching,
        )
        for dimension, n_rows in sorted(dimension_counts)
    ]
    discard(valid_vectors)
    return indexes


def _build_index(
    rows: DataFrame, n_rows: int, sample_size: int, branching: int
) -> VectorIndex:
    sample = (
        _to_matrix(_deterministic_sample(rows, n_rows, sample_size))
        if n_rows
        else np.zeros((1, 0))
    )
    target_leaves = min(
        2 * isqrt(n_rows), _MOST_CENTRE_VALUES // max(sample.shape[1], 1)
    )
    n_leaves = max(min(target_leaves, len(sample) // _SAMPLES_PER_LEAF), 1)
    index, assignments = _assign_to_leaves(
        rows, KMeansTree.fit(sample, n_leaves, branching)
    )
    if len(sample) < n_rows and target_leaves >= 2 * n_leaves:
        subtrees = _fit_subtrees(index, n_rows / target_leaves, sample_size, branching)
        discard(assignments)
        index, _ = _assign_to_leaves(rows, index.tree.grafted(subtrees))
    return index


def _assign_to_leaves(
    rows: DataFrame, tree: KMeansTree
) -> tuple[VectorIndex, StagedTable]:
    broadcast_tree = rows.sparkSession.sparkContext.broadcast(vars(tree))

    def assign_batches(batches):
        for batch in filter(len, batches):
            leaves = KMeansTree(**broadcast_tree.value).leaves_of(_to_matrix(batch))
            yield batch.append_column("leaf", pa.array(leaves))

    assignments = materialize(
        rows.mapInArrow(assign_batches, "vec_id long, vector array<double>, leaf long")
    )
    sizes = np.zeros(len(tree.centres), np.int64)
    for leaf, size in assignments.rows.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return VectorIndex(tree, assignments.rows, sizes), assignments


def _fit_subtrees(
    index: VectorIndex, leaf_size: float, sample_size: int, branching: int
) -> dict[int, KMeansTree]:
    """Fit a subtree for each oversized leaf on the executors, with about `leaf_size` vectors per leaf."""
    n_leaves = np.maximum(np.rint(index.sizes / leaf_size), 1).astype(int)
    quotas = np.minimum(4 * _SAMPLES_PER_LEAF * n_leaves, sample_size)
    leaf_quotas = pa.table(
        {"leaf": np.arange(len(quotas)), "quota": quotas, "size": index.sizes}
    )
    # Safe to broadcast: at most one row per node of a tree that has already been broadcast.
    leaf_quotas = broadcast(
        index.rows.sparkSession.createDataFrame(leaf_quotas.filter(n_leaves > 1))
    )
    sampled = index.rows.join(leaf_quotas, "leaf").filter(
        "pmod(xxhash64(vec_id), size) < quota"
    )

    def fit_subtree(sample: pa.Table):
        leaf = sample["leaf"][0].as_py()
        tree = KMeansTree.fit(
            _to_matrix(sample.sort_by("vec_id")), n_leaves[leaf], branching
        )
        children = [
            (child_range.start, child_range.stop) for child_range in tree.children
        ]
        yield pa.record_batch(
            {"leaf": [leaf], "centres": [[*tree.centres]], "below": [children]}
        )

    schema = "leaf long, centres array<array<double>>, below array<array<long>>"
    partitioned = sampled.repartition(task_count(sampled, len(quotas)), "leaf")
    return {
        leaf: KMeansTree(np.array(centres), [range(*bounds) for bounds in children])
        for leaf, centres, children in apply_per_group(
            partitioned, ["leaf"], fit_subtree, schema
        ).collect()
    }


def nearest_neighbours(
    indexes: Sequence[VectorIndex],
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    calibration_queries: int = 256,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each of the `queries` (`vec_id`, `embedding`).

    The columns are `query_id`, `rank` (1-based; ties go to the smaller id), `vec_id` and `score`,
    the distance in double precision. A query never matches its own id, and gets fewer than `k` rows
    only if the index has no more. Up to `calibration_queries` queries are also run by brute force
    to calibrate the number of leaf visits needed to reach `recall`. Large leaves are searched in
    tiles of about `tile_rows` vectors by `tile_rows` queries.

    Each query searches only vectors of the same dimension. Invalid queries are skipped by the same
    rules as in `build_indexes`.
    """
    search_args = k, recall, calibration_queries, tile_rows
    return union(_search_index(index, queries, *search_args) for index in indexes)


def _search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    calibration_queries: int,
    tile_rows: int,
) -> DataFrame:
    spark = queries.sparkSession
    dimension = index.tree.centres.shape[1]
    valid_queries = materialize(
        _clean_vectors(queries).filter(f"size(vector) = {dimension}")
    )
    visits = calibrate_leaf_visits(index, valid_queries, k, recall, calibration_queries)
    broadcast_index = spark.sparkContext.broadcast((vars(index.tree), index.sizes))

    def route_queries(batches):
        tree = KMeansTree(**broadcast_index.value[0])
        sizes = broadcast_index.value[1]
        for batch in filter(len, batches):
            leaves = [
                list(_select_leaves(tree, sizes, point, visits, k))
                for point in _to_matrix(batch)
            ]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def search_partition(batches):
        return _reduce_top_k(map(search_tile, iter_groups(batches, "leaf", "tile")), k)

    def search_tile(tile: pa.Table) -> pa.RecordBatch:
        is_query = tile["is_left"].to_numpy()
        return _exact_knn(tile.filter(is_query), tile.filter(~is_query), k)

    n_tasks = max(
        spark.sparkContext.defaultParallelism, valid_queries.count // _QUERIES_PER_TASK
    )
    schema = "vec_id long, vector array<double>, leaves array<long>"
    routes = materialize(
        valid_queries.rows.repartition(n_tasks).mapInArrow(route_queries, schema)
    )
    discard(valid_queries)
    probes = routes.rows.selectExpr("vec_id", "vector", "explode(leaves) AS leaf")
    tiled = repartition_by_tile(_build_leaf_tiles(probes, index, tile_rows), "leaf")
    candidates = tiled.sortWithinPartitions("leaf", "tile").mapInArrow(
        search_partition, _RESULT_SCHEMA
    )
    return _rank_neighbours(candidates, k).select("query_id", "rank", "vec_id", "score")


def calibrate_leaf_visits(
    index: VectorIndex,
    queries: StagedTable,
    k: int,
    recall: float,
    calibration_queries: int,
) -> int:
    """Return the leaf visits needed to reach `recall` on up to `calibration_queries` sampled queries."""
    if not 0 < recall <= 1 or min(k, calibration_queries) < 1:
        raise ValueError(
            "recall must be above 0 and at most 1, and the counts positive"
        )
    if not queries.count:
        return 1
    sample = _deterministic_sample(queries.rows, queries.count, calibration_queries)
    broadcast_sample = index.rows.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(batches):
        return _reduce_top_k(
            (_exact_knn(broadcast_sample.value, batch, k) for batch in batches), k
        )

    ground_truth = _rank_neighbours(
        index.rows.mapInArrow(brute_force_search, _RESULT_SCHEMA), k
    ).select("query_id", "leaf")
    true_leaves = dict(
        summarise(ground_truth, ["query_id"], leaves="collect_list(leaf)").collect()
    )
    required_visits = []
    for query_id, point in zip(sample["vec_id"].to_pylist(), _to_matrix(sample)):
        remaining_by_leaf = Counter(true_leaves.get(query_id, ()))
        leaves = (leaf for leaf in index.tree.best_bins(point) if index.sizes[leaf])
        for visit_number, leaf in enumerate(leaves, 1):
            required_visits += [visit_number] * remaining_by_leaf.pop(leaf, 0)
            if not remaining_by_leaf:
                break
    required_visits = np.array(required_visits or [1])
    visits = 1
    while (measured_recall := np.mean(required_visits <= visits)) < recall:
        visits = ceil(visits * _VISIT_GROWTH_FACTOR)
    log.info(
        "%d visits of %d leaves reach recall %.3f",
        visits,
        (index.sizes > 0).sum(),
        measured_recall,
    )
    return visits


def _build_leaf_tiles(
    probes: DataFrame, index: VectorIndex, tile_rows: int
) -> DataFrame:
    """Split the queries and indexed vectors of each visited leaf into tiles."""
    both_sides = probes.selectExpr("leaf", "true AS asks").union(
        index.rows.selectExpr("leaf", "false")
    )
    split_counts = summarise(
        both_sides,
        ["leaf"],
        n_left=f"ceil(count_if(asks) / {tile_rows})",
        n_right=f"ceil(count_if(NOT asks) / {tile_rows})",
    )
    split_counts = broadcast_if_small(materialize(split_counts.filter("n_left > 0")))
    return assign_tiles(
        skew_safe_join(probes, split_counts, ["leaf"]),
        skew_safe_join(index.rows, split_counts, ["leaf"]),
        "vec_id",
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) vector"
    )
    is_finite = "forall(vector, x -> (abs(x) < double('inf')) IS TRUE)"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return first_per_key(valid_rows, ["vec_id"], "vector")


def _deterministic_sample(rows: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample at most `size` rows by a hash of the id, independently of partitioning."""
    hashed = rows.selectExpr("*", f"pmod(xxhash64(vec_id), {n_rows}) AS lot")
    sample = (
        hashed.filter(f"lot < {2 * size + 32}").orderBy("lot", "vec_id").limit(size)
    )
    return sample.drop("lot").toArrow().sort_by("vec_id")


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = pa.table(rows)["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(rows), -1)


def _select_leaves(
    tree: KMeansTree, sizes, point: np.ndarray, visits: int, k: int
) -> Iterator[int]:
    """Yield the best `visits` non-empty leaves, and more until they hold `k` rows besides the query."""
    n_rows = 0
    for leaf in tree.best_bins(point):
        if sizes[leaf]:
            yield leaf
            visits, n_rows = visits - 1, n_rows + sizes[leaf]
            if visits <= 0 and n_rows > k:
                return


def _exact_knn(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch | None:
    """Return each query's `k` nearest rows, shortlisted by a matrix product and rescored exactly."""
    if not len(queries) or not len(rows):
        return None
    query_vectors = _to_matrix(queries)
    vectors = _to_matrix(rows)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    tolerance = 1e-12 * (
        np.square(query_vectors).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    batch_size = ceil(_PAIRS_PER_BATCH / len(rows))
    kth = min(k, len(rows) - 1)
    results = []
    for start in range(0, len(query_vectors), batch_size):
        approx_sq_dists = squared_distances(
            query_vectors[start : start + batch_size], vectors
        )
        thresholds = (
            np.partition(approx_sq_dists, kth, axis=1)[:, kth]
            + tolerance[start : start + batch_size]
        )
        query_idx, row_idx = np.nonzero(~(approx_sq_dists > thresholds[:, None]))
        not_self = query_ids[query_idx + start] != vec_ids[row_idx]
        query_idx, row_idx = query_idx[not_self] + start, row_idx[not_self]
        chunks = np.array_split(
            np.arange(len(row_idx)), row_idx.size * query_vectors.shape[1] // 2**21 + 1
        )
        sq_dists = [
            np.square(query_vectors[query_idx[chunk]] - vectors[row_idx[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
        columns = [
            query_ids[query_idx],
            vec_ids[row_idx],
            np.sqrt(np.concatenate(sq_dists)),
            leaves[row_idx],
        ]
        results.append(
            _top_k_per_query(
                [pa.record_batch(columns, ["query_id", "vec_id", "score", "leaf"])], k
            )
        )
    return pa.concat_batches(results)


def _top_k_per_query(batches: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    order = np.lexsort(
        [rows[name].to_numpy() for name in ("vec_id", "score", "query_id")]
    )
    is_group_start = run_start_mask(rows["query_id"].to_numpy()[order])
    group_starts = np.flatnonzero(is_group_start)[
        sizes_to_offsets(is_group_start)[1:] - 1
    ]
    return rows.take(order[np.arange(len(order)) - group_starts < k])


def _reduce_top_k(
    batches: Iterable[pa.RecordBatch | None], k: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's results to the top `k` per query before the shuffle, in bounded memory."""
    buffer, n_buffered = [], 0
    for batch in filter(None, batches):
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) > _PAIRS_PER_BATCH:
            yield _top_k_per_query(buffer, k)
            buffer, n_buffered = [], 0
    if buffer:
        yield _top_k_per_query(buffer, k)


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
    )
    return candidates.selectExpr("*", rank_expr).filter(f"rank <= {k}")
