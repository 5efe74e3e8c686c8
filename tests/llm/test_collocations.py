"""Tests for the phrase graph and collocation mining, checked against brute-force n-gram counts."""

import random

import pyarrow as pa
import pytest

from kerbline.llm import phrase_graph as graphs
from kerbline.llm.collocations import dice_score, mine_collocations, rank_collocations
from tests.llm.corpora import sorted_tuples, frame, edge_case_rows
from tests.llm.plain_versions import collocation_rows, phrase_counts


def make_labelled_df(spark, rows):
    return frame(spark, rows, lang=pa.string(), text=pa.string())


def random_collocation_text(rng: random.Random) -> str:
    """Generate small-vocabulary text with a frequent bigram, a fixed phrase and all delimiter types."""
    fixed_phrase = "one two three four five six seven eight nine ten eleven twelve"
    parts = [
        "Of the",
        "of the",
        "a",
        "b",
        "É",
        "é",
        "\x00",
        fixed_phrase,
        str(rng.randrange(50)),
    ]
    delimiters = " " * 20 + "\t.,;:!?\n\v\f\r"
    return "".join(rng.choice(parts) + rng.choice(delimiters) for _ in range(40))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    mixed_rows = [
        (rng.choice(["aa", "b b%", "", None, "und"]), random_collocation_text(rng))
        for _ in range(120)
    ]
    return [
        *mixed_rows,
        *mixed_rows[:9],
        *(("cc", text) for _, text in edge_case_rows()),
        ("dd", "la " * 50),
    ]


@pytest.mark.parametrize(
    "order, min_count, words_per_target", [(4, 5, 2**19), (4, 3, 400), (2, 1, 2000)]
)
def test_counts_and_ranks_match_reference(
    spark, monkeypatch, rows, order, min_count, words_per_target
):
    monkeypatch.setattr(graphs, "_WORDS_AT_ONCE", 7001)
    graph = graphs.build_phrase_graph(
        make_labelled_df(spark, rows), order, min_count, words_per_target
    )
    assert sorted_tuples(
        graph.counts().select("lang", "phrase", "f").collect()
    ) == sorted_tuples(
        (lang, " ".join(words), n)
        for lang, counts in phrase_counts(rows, order).items()
        for words, n in counts.items()
        if n >= min_count or not words
    )
    actual = rank_collocations(graph, top=60).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        collocation_rows(rows, order, min_count, top=60)
    )


def test_unary_paths_stop_at_branches_and_segment_boundaries(spark):
    texts = ["a b c d e f g h i j k l m"] * 2 + [
        "h i j",
        "p q r s t u",
        "p q r s t v",
    ] * 2
    graph = graphs.build_phrase_graph(
        make_labelled_df(spark, [("aa", text) for text in texts]), 4, 2
    )
    assert {("".join(path.words), path.weight) for path in graph.paths.collect()} == {
        ("abcdefghij", 2),
        ("hijklm", 2),
        ("pqrst", 4),
        ("rstu", 2),
        ("rstv", 2),
    }


def test_dice_score_is_exact_beyond_64_bits(spark):
    count = 2**62 + 1
    left = 2**63 - 1
    right = 2**62 + 2
    score = dice_score(f"{count}L", f"{left}L", f"{right}L")
    assert spark.sql(f"SELECT {score}").first()[0] == 2_000_000 * count // (
        left + right
    )


def test_empty_input(spark):
    assert mine_collocations(make_labelled_df(spark, [])).collect() == []
