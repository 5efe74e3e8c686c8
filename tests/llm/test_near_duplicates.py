"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from kerbline.llm.sketches import (
    MinHash,
    compute_parity_sketches,
    compute_shingle_sets,
    compute_signatures,
)
from kerbline.operators import graphs
from kerbline.session import ROWS_PER_TASK
from tests.llm.corpora import (
    sorted_tuples,
    make_documents_df,
    edge_case_rows,
    random_text,
    perturb_words,
)


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    n_shingles = max(len(words) - n_words + 1, bool(words))
    return {tuple(words[start : start + n_words]) for start in range(n_shingles)}


def brute_force_near_duplicates(rows, n_words):
    shingle_sets, groups = [shingles(text, n_words) for _, text in rows], list(
        range(len(rows))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 10 * len(a & b) >= 8 * (len(a) + len(b) - len(a & b)):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups):
        ids = [
            row[0] for row, g in zip(rows, groups) if g == group and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def near_duplicate_rows():
    """Return rows with exact duplicates, an edit chain, a near-threshold cluster and a shared passage."""
    rng = random.Random(3)
    base = random_text(rng, 120)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(perturb_words(rng, chain[-1], 2))
    texts = [
        *chain,
        *(perturb_words(rng, base, rng.randint(1, 7)) for _ in range(70)),
        *(f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(50)),
        *[random_text(rng, 30)] * 40,
        *("ONE", "one\n", "a b", "A\tb", "b a", "É", "é", "a b a b a", "b a b"),
    ]
    rng.shuffle(texts)
    return [*edge_case_rows(), *enumerate(texts, 100), (None, chain[0])]


@pytest.mark.parametrize("n_words, rows_per_task", [(2, 200_000), (2, 1500), (5, 100)])
def test_groups_match_brute_force(spark, configure, n_words, rows_per_task):
    configure({ROWS_PER_TASK: rows_per_task})
    rows = near_duplicate_rows()
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), MinHash(n_words))
    assert sorted_tuples(groups_df.collect()) == sorted_tuples(
        brute_force_near_duplicates(rows, n_words)
    )


def test_first_edge_contraction_pass_uses_multiple_tasks(spark, monkeypatch):
    original_local_roots = graphs._local_roots
    first_pass_block_counts = []

    def spy_local_roots(edges, salt, spread):
        roots, n_blocks = original_local_roots(edges, salt, spread)
        if salt == 0:
            first_pass_block_counts.append(n_blocks)
        return roots, n_blocks

    monkeypatch.setattr(graphs, "_local_roots", spy_local_roots)
    rng = random.Random(5)
    paired_texts = [
        text + suffix
        for text in [random_text(rng, 30) for _ in range(300)]
        for suffix in ("", " x")
    ]
    rows = [*near_duplicate_rows(), *enumerate(paired_texts, 1000)]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), MinHash(2))
    assert sorted_tuples(groups_df.collect()) == sorted_tuples(
        brute_force_near_duplicates(rows, 2)
    )
    assert len(first_pass_block_counts) == 2
    assert min(first_pass_block_counts) >= min(spark.sparkContext.defaultParallelism, 2)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), MinHash(2)
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_matches_short_pairs_with_adversarial_signatures_in_large_clusters(spark):
    texts = []
    for prefix in ("p871", "p3443", "p3804"):
        short_text = " ".join(f"{prefix}w{n}" for n in range(5))
        texts += [
            short_text,
            f"{short_text} {prefix}w5",
            *(f"x{n} y{n} {short_text}" for n in range(2000)),
        ]
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(make_documents_df(spark, rows), MinHash(2)).collect()
    clusters = (rows[start : start + 2002] for start in range(0, len(rows), 2002))
    assert sorted_tuples(actual) == sorted_tuples(
        row for cluster in clusters for row in brute_force_near_duplicates(cluster, 2)
    )
    assert sorted(row.doc_id for row in actual if not row.kept) == [1, 2003, 4005]


def test_parity_sketches_never_overestimate_symmetric_difference():
    rng = random.Random(9)
    for n_words in (1, 5, 32, 33, 64, 70, 1000):
        text = random_text(rng, n_words)
        texts = [
            text,
            f"{perturb_words(rng, text, n_words // 9)} {random_text(rng, n_words // 4)}",
        ]
        sketch_words, offsets = compute_parity_sketches(
            *compute_shingle_sets(pa.array(texts), 1)
        )
        sketch_xor = np.bitwise_xor.reduce(
            sketch_words.reshape(-1, np.diff(offsets).min())
        )
        n_differing = len(shingles(texts[0], 1) ^ shingles(texts[1], 1))
        assert n_differing / 2 <= np.bitwise_count(sketch_xor).sum() <= n_differing


def test_keeps_one_row_per_group(spark):
    rng = random.Random(0)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    expected = [
        (3, perturb_words(rng, text, 1)),
        (3, other_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    docs_df = make_documents_df(
        spark,
        [(5, text), (None, text), (4, text), expected[0], (6, other_text), *expected],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


@pytest.mark.parametrize("size", [10, 100, 2000])
def test_signatures_estimate_jaccard_similarity_of_sparse_and_dense_sets(size):
    spans = [(0, size * 9 // 10), (size // 10, size)]
    texts = [
        " ".join(f"{pair}w{n}" for n in range(*span))
        for pair in range(100)
        for span in spans
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 1), MinHash().bins
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.04
    )


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
