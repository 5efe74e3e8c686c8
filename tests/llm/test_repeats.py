"""Test suffix sorting and repeat removal against a naive sort and brute-force window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import frames
from kerbline.llm.repeats import remove_repeats, strip_repeats
from kerbline.llm.suffix_array import SizingConfig, encode_block_text, sort_suffixes
from kerbline.scratch import union_staged_tables
from tests.llm.corpora import (
    sorted_tuples,
    make_documents_df,
    edge_case_rows,
    random_text,
    perturb_words,
)


def brute_force_repeats(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + width] for t in texts for pos in range(len(t) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - width + 1):
            if window_counts[text[pos : pos + width]] > 1:
                repeat_mask[pos : pos + width] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained


def run_repeat_removal(spark, rows, *args):
    results = remove_repeats(make_documents_df(spark, rows), *args).collect()
    return sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in results
    )


def test_suffixes_are_sorted_across_many_ranges_and_passes(spark):
    rng = random.Random(5)
    strings = [
        bytes(rng.choices([1, 2], [9, 1], k=rng.randint(1, 40))) for _ in range(900)
    ]
    texts = [b"\0".join([*strings[block::12], b""]) for block in range(12)]
    block_symbols = [np.frombuffer(text, np.uint8) for text in texts]
    rows = [
        (block, encode_block_text(symbols, symbols > 0))
        for block, symbols in enumerate(block_symbols)
    ]
    blocks_df = spark.createDataFrame(rows, "block long, text binary").coalesce(2)

    def to_batches(partition):
        columns = [
            np.full(len(partition.places), partition.number),
            partition.places,
            partition.blocks,
            partition.positions,
        ]
        yield pa.record_batch(columns, ["range", "place", "block", "position"])

    schema = "range long, place long, block long, position long"
    size = sum(map(len, texts))
    tables = sort_suffixes(
        blocks_df, size, 27, to_batches, schema, sizing=SizingConfig(range_records=80)
    )
    actual = sorted(union_staged_tables(tables).collect())
    suffixes = [texts[row.block][row.position :].split(b"\0")[0][:27] for row in actual]
    assert suffixes == sorted(
        s[pos : pos + 27] for s in strings for pos in range(len(s))
    )
    assert max(Counter(row.range for row in actual).values()) < 4 * 80


def test_edge_cases_and_injected_repeats_match_brute_force(spark):
    rng = random.Random(2)
    passage = random_text(rng, 100)
    base = random_text(rng, 400, "cc")
    texts = [
        f"1{passage[:200]}2",
        f"3{passage[:200]}4",
        f"5{passage[300:499]}6",
        f"7{passage[300:499]}8",
        base,
        perturb_words(rng, base, 6),
        f"{random_text(rng, 70)} " * 2,
        "q" * 200,
        "r" * 201,
        "abc" * 67 + "ab",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100)]
    assert run_repeat_removal(spark, rows) == sorted_tuples(
        brute_force_repeats(rows, 200)
    )


@pytest.mark.parametrize(
    "width, sizing",
    [
        (1, SizingConfig()),
        (12, SizingConfig(256, 700)),
        (9, SizingConfig(2048, 3000, max_ranges=4)),
        (12, SizingConfig(256, 300, max_fan_out=2)),
    ],
    ids=["single bytes", "small blocks and ranges", "several sorts", "two hops"],
)
def test_random_two_letter_texts_match_brute_force(spark, width, sizing):
    rng = random.Random(width)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.choice([5, 40, 600])))) for n in range(16)
    ]
    rows += [(20, "xyé"), (21, "a" * 900)]
    assert run_repeat_removal(spark, rows, width, sizing) == sorted_tuples(
        brute_force_repeats(rows, width)
    )


def test_strip_repeats_preserves_schema_character_boundaries_and_unaffected_rows(spark):
    rows = [(1, "å-123-é!"), (2, "ĥ-123-è?"), (3, None), (4, "")]
    rows += [(5, "twin"), (6, "twin"), (7, "own")]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "99L AS n_chars")
    stripped_df = strip_repeats(docs_df, 3, length_column="n_chars")
    assert stripped_df.dtypes == docs_df.dtypes
    assert sorted_tuples(
        stripped_df.select("doc_id", "text", "n_chars").collect()
    ) == sorted_tuples(
        [(1, "!", 1), (2, "?", 1), (3, None, 99), (4, "", 99), (7, "own", 99)]
    )


def test_strip_repeats_preserves_existing_replacement_characters(spark):
    rows = [
        (1, "\ufffdA-same passage-B\ufffd"),
        (2, "🙂-same passage-\ufffd!"),
        (3, "🙃-same pass"),
    ]
    stripped_df = strip_repeats(make_documents_df(spark, rows), 8).select(
        "doc_id", "text"
    )
    assert sorted_tuples(stripped_df.collect()) == [
        (1, "\ufffdAB\ufffd"),
        (2, "🙂\ufffd!"),
        (3, "🙃"),
    ]


def test_text_spanning_many_blocks(spark):
    rng = random.Random(4)
    passage = random_text(rng, 6_000)
    rows = [
        (1, f"{random_text(rng, 150_000)} {passage} {random_text(rng, 500)} {passage}"),
        (2, passage[:900]),
    ]
    assert run_repeat_removal(
        spark, rows, 200, SizingConfig(2**14, 2**15)
    ) == sorted_tuples(brute_force_repeats(rows, 200))


def test_empty_input_and_input_without_repeats(spark):
    assert run_repeat_removal(spark, []) == []
    text = random_text(random.Random(0), 100)
    assert run_repeat_removal(spark, [(1, text)]) == [(1, len(text), [], text.encode())]


def shuffle_row_counts(node) -> list[int]:
    """Return the number of rows written by each `_spread` shuffle in an executed plan."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return shuffle_row_counts(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return shuffle_row_counts(node.plan())
    children = (node.children().apply(i) for i in range(node.children().size()))
    child_counts = [count for child in children for count in shuffle_row_counts(child)]
    if node_type == "ShuffleExchangeExec" and "_spread" in node.simpleString(100):
        return [node.metrics().apply("shuffleRecordsWritten").value(), *child_counts]
    return child_counts


def test_texts_without_repeats_are_not_shuffled_for_span_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(n, f"{n:03d}") for n in range(200)] + [(200, "twin"), (201, "twin")]
    result_df = remove_repeats(make_documents_df(spark, rows), 3)
    assert len(result_df.collect()) == len(rows)
    assert (
        2
        <= max(shuffle_row_counts(result_df._jdf.queryExecution().executedPlan()))
        < 20
    )


@pytest.mark.parametrize(
    "keys_per_word", [0, 48], ids=["too many keys", "one crowded word"]
)
def test_saturated_filter_does_not_drop_or_duplicate_rows(
    spark, monkeypatch, keys_per_word
):
    monkeypatch.setattr(frames, "_FILTER_WORDS", 1)
    monkeypatch.setattr(frames, "_KEYS_PER_WORD", keys_per_word)
    rows = [(n % 7, f"{n:03d}") for n in [*range(100), *range(20), 0]]
    rows += [(None, None), (None, None), (1, ""), (None, "x099y")]
    assert run_repeat_removal(spark, rows, 3) == sorted_tuples(
        brute_force_repeats(rows, 3)
    )
