"""Test SimHash fingerprints and BK-tree search against bit counting and all-pairs comparison."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.bk_trees import BKForest
from kerbline.llm.simhash import (
    SimHash,
    bucket_masks,
    drop_simhash_duplicates,
    compute_fingerprints,
    find_near_duplicate_components,
    simhash_groups,
)
from kerbline.scratch import stage
from tests.llm.corpora import (
    sorted_tuples,
    make_documents_df,
    edge_case_rows,
    random_text,
    perturb_words,
)
from tests.llm.plain_versions import component_representatives, simhash, simhash_rows


def flip_bits(
    rng: random.Random, value: int, n_bits: int, bit_positions=range(64)
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


def clustered_values(rng: random.Random) -> list[int]:
    """Generate fingerprint chains with steps near the Hamming radius, a dense cluster and boundary values."""
    values = {0, 2**63, 2**64 - 1}
    for value in (rng.getrandbits(64) for _ in range(60)):
        for _ in range(8):
            values.add(value := flip_bits(rng, value, rng.randint(3, 5)))
    centre = rng.getrandbits(64)
    values |= {
        flip_bits(rng, centre, rng.randint(0, 7), range(20, 44)) for _ in range(700)
    }
    return rng.sample(sorted(values), len(values))


def collect_clusters(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for value, component_id in pairs:
        members[component_id].add(value)
    return {frozenset(group) for group in members.values() if len(group) > 1}


def brute_force_clusters(values, radius: int) -> set[frozenset]:
    return collect_clusters(
        component_representatives(
            values, lambda a, b: (a ^ b).bit_count() <= radius
        ).items()
    )


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_bitwise_majority_vote(width):
    texts = [text or "" for _, text in edge_case_rows()] + [
        "a b c d e",
        "same " * 700,
        "A\vb  C",
    ]
    actual = compute_fingerprints(pa.array(["skipped", *texts])[1:], SimHash(width))
    assert actual.tolist() == [simhash(text, width) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 4, 20])
def test_bk_tree_components_match_brute_force(radius):
    values = np.array(clustered_values(random.Random(radius)), np.uint64)
    keys = np.zeros_like(values)
    tree = BKForest.build(keys, values)
    members, roots = (
        endpoints.tolist() for endpoints in tree.connect(keys, values, radius)
    )
    assert collect_clusters(zip(members + roots, roots * 2)) == brute_force_clusters(
        values.tolist(), radius
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**15])
def test_fingerprints_within_radius_share_a_bucket_at_any_scale(n_fingerprints):
    rng = random.Random(0)
    for radius in (0, 3, 4, 9):
        masks = bucket_masks(n_fingerprints, radius)
        differences = [flip_bits(rng, 0, radius) for _ in range(500)]
        assert all(any(not mask & diff for mask in masks) for diff in differences)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_sharding_skewed_buckets_preserves_components(spark, broadcast_bytes):
    values = clustered_values(random.Random(7))
    table = pa.table({"node": np.array(values, np.uint64).view(np.int64)})
    config = SimHash(shard_size=150, broadcast_bytes=broadcast_bytes)
    actual = find_near_duplicate_components(
        stage(spark.createDataFrame(table)), config
    ).collect()
    assert collect_clusters(
        (node % 2**64, component) for node, component in actual
    ) == brute_force_clusters(values, 4)


def test_edge_cases_and_injected_duplicates_match_reference(spark):
    rng = random.Random(5)
    base = random_text(rng, 1500)
    duplicates = [(100 + n, perturb_words(rng, base, n)) for n in range(40)]
    rows = [*edge_case_rows(), (99, base.upper()), *duplicates]
    actual = simhash_groups(make_documents_df(spark, rows), SimHash(4)).collect()
    assert sorted_tuples(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == sorted_tuples(simhash_rows(rows, 4))
    assert len({row.fingerprint for row in actual if row.component_id == 99}) > 3


def test_deduplication_keeps_one_document_per_group_and_all_columns(spark, either_size):
    rng = random.Random(6)
    base = random_text(rng, 1500)
    duplicates = [(100 + n, perturb_words(rng, base, n % 3)) for n in range(40)]
    rows = [*edge_case_rows(), (None, base), *duplicates]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "text", "doc_id", "7 AS heads", "8 AS component_id"
    )
    retained_ids = {None, *(component_id for *_, component_id in simhash_rows(rows, 5))}
    assert sorted_tuples(drop_simhash_duplicates(docs_df).collect()) == sorted_tuples(
        (text, doc_id, 7, 8) for doc_id, text in rows if doc_id in retained_ids
    )


def test_empty_input(spark):
    assert drop_simhash_duplicates(make_documents_df(spark, [])).collect() == []
    assert simhash_groups(make_documents_df(spark, [])).collect() == []
