"""Tests for benchmark decontamination, checked against a full edit-distance DP."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.contamination import (
    MatchConfig,
    drop_leaks,
    find_leaks,
    min_substring_edit_distance,
)
from tests.llm.corpora import (
    sorted_tuples,
    make_documents_df,
    frame,
    edge_case_rows,
    random_text,
)


def reference_edit_distance(pattern, text):
    code_points = np.array(list(map(ord, text)), int)
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(pattern, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        )
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, rows):
    return frame(spark, rows, item_id=pa.int64(), text=pa.string())


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abéc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_chars", [2**21, 300])
def test_finds_exactly_the_leaks_within_max_edit_distance(spark, block_chars):
    rng = random.Random(4)
    texts = [
        random_text(rng, n, lang)
        for n, lang in [(8, "aa"), (20, "aa"), (25, "bb"), (30, "cc")]
    ]
    items = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    items += [(7, None), (8, "ka"), (9, "z" * 30)]
    injected_texts = [
        f"{random_text(rng, rng.choice([0, 30]))}{apply_random_edits(rng, text, n)}{random_text(rng, rng.choice([0, 30]))}"
        for text in texts
        for n in range(len(text) // 10 + 5)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(injected_texts, 100),
        (99, texts[1].upper().replace(" ", "\n ")),
    ]
    leaks = [row for row in rows if re.search(r"\bka\b", (row[1] or "").lower())]
    expected = [(doc_id, 8, 0, 0) for doc_id, _ in leaks]
    for item_id, item in set(items):
        for doc_id, text in rows if len(item or "") >= 20 else ():
            distance = reference_edit_distance(
                item, " ".join((text or "").lower().split())
            )
            if distance <= len(item) // 10:
                expected.append((doc_id, item_id, distance, len(item) // 10))
                leaks.append((doc_id, text))
    inputs = (
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        MatchConfig(block_chars=block_chars),
    )
    assert sorted_tuples(find_leaks(*inputs).collect()) == sorted_tuples(expected)

    clean_df = drop_leaks(*inputs)
    contaminated = set(leaks)
    assert clean_df.columns == inputs[0].columns and 30 < len(contaminated) < len(
        injected_texts
    )
    assert sorted_tuples(row[:2] for row in clean_df.collect()) == sorted_tuples(
        r for r in rows if r not in contaminated
    )


@pytest.mark.parametrize("block_chars", [2**21, 0])
def test_short_items_require_exact_match_on_word_boundaries(spark, block_chars):
    # The questions and their variants are synthetic.
    items = [(1, "Name a  red fruit"), (2, "2+2=?"), (3, "天空是什么颜色"), (4, " \n")]
    leaks = [
        (1, "name a red fruit"),
        (1, "rename a red fruit, or (NAME a\nred fruit)."),
    ]
    leaks += [(2, "so 2+2=?four"), (3, "请问天空是什么颜色呢")]
    clean_texts = [
        "rename a red fruit",
        "name a red fruits",
        "name a rad fruit",
        "12+2=?",
        " \n",
    ]
    rows = list(enumerate([text for _, text in leaks] + clean_texts))
    inputs = (
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        MatchConfig(block_chars=block_chars),
    )
    expected = [(doc_id, item_id, 0, 0) for doc_id, (item_id, _) in enumerate(leaks)]
    assert sorted_tuples(find_leaks(*inputs).collect()) == expected
    assert sorted(row.text for row in drop_leaks(*inputs).collect()) == sorted(
        clean_texts
    )


def test_multi_block_benchmark_scans_documents_once(spark):
    rng = random.Random(6)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(n, random_text(rng, 12, "bb")) for n in range(400)]
    rows = [
        (n, f"{random_text(rng, 20)} {apply_random_edits(rng, items[7 * n][1], 3)}")
        for n in range(50)
    ]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents_df(spark, rows)
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    leaks_df = find_leaks(
        docs_df, make_benchmark_df(spark, items), MatchConfig(block_chars=500)
    )
    assert sorted(row[:2] for row in leaks_df.collect()) == [
        (n, 7 * n) for n in range(50)
    ]
    assert rows_read.value == len(rows)


def test_logs_items_matching_the_most_documents(spark, caplog):
    docs_df = make_documents_df(spark, [(n, f"so the word {n % 5}") for n in range(10)])
    assert drop_leaks(
        docs_df, make_benchmark_df(spark, [(1, "word 3"), (2, "the"), (3, "th")])
    ).isEmpty()
    assert "{2: 10, 1: 2}" in caplog.text


def test_empty_inputs(spark):
    rows = [(1, random_text(random.Random(0), 20))]
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        drop_leaks(make_documents_df(spark, rows), make_benchmark_df(spark, [])).count()
        == 1
    )
