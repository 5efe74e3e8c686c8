"""Test that the suffix sort steps order keys of any width correctly while sorting few rows."""

import random
from bisect import bisect_left, bisect_right
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import suffix_array
from kerbline.llm.arrays import sort_order
from kerbline.llm.packets import pack
from kerbline.llm.suffix_array import SizingConfig, encode_block_text, sort_suffixes
from kerbline.scratch import union_staged_tables

DEPTH = 6
NON_NEGATIVE_INTS = (
    st.integers(0, 3) | st.integers(0, 2**35) | st.integers(0, 2**63 - 1)
)
TRIPLES = st.lists(st.tuples(NON_NEGATIVE_INTS, NON_NEGATIVE_INTS, NON_NEGATIVE_INTS))


def to_columns(triples):
    return list(np.array(triples, np.int64).reshape(-1, 3).T)


def ranked_block(alphabet, size, rank_step=1):
    """Return a random block and its prefixes, with sample suffixes ranked to `DEPTH` and ties broken randomly."""
    rng = random.Random(size)
    text = rng.choices(alphabet, k=size - 1) + [0] * DEPTH
    prefixes = [text[pos : pos + DEPTH] for pos in range(size)]
    sample = sorted(
        (pos for pos in range(size) if pos % 3),
        key=lambda i: (prefixes[i], rng.random()),
    )
    ranks = np.zeros(size, np.int64)
    ranks[sample] = np.arange(len(sample)) * rank_step + 1
    packed = pack([np.concatenate([ranks[1::3], [0], ranks[2::3]])])
    symbols = np.array(text[:size])
    return (
        suffix_array._RankedSuffixes(0, [symbols, symbols > 0], packed),
        prefixes[:-1],
    )


@pytest.fixture
def sorted_rows(monkeypatch):
    """Record the row count of each `sort_order` call made by `suffix_array`."""
    row_counts = []

    def sort_order_spy(columns):
        row_counts.append(len(columns[0]))
        return sort_order(columns)

    monkeypatch.setattr(suffix_array, "sort_order", sort_order_spy)
    return row_counts


def test_merge_sorts_only_unranked_suffixes(sorted_rows):
    block, prefixes = ranked_block([1, 2, 3], 3000)
    positions = np.arange(len(prefixes))
    ranks, _ = block.places(positions, block.records(positions))
    assert [prefixes[i] for i in np.argsort(ranks)] == sorted(prefixes)
    assert sum(sorted_rows) == 1000


def test_range_partitioning_sorts_few_records(sorted_rows):
    ranks = np.random.default_rng(0).integers(2**27, size=50_000)
    splitters = np.sort(ranks[:100])
    actual = suffix_array._assign_range_partitions([ranks], [splitters])
    assert actual.tolist() == np.searchsorted(splitters, ranks, side="right").tolist()
    assert sum(sorted_rows) < 500


@pytest.mark.parametrize("rank_step", [1, 2**30])
@pytest.mark.parametrize(
    "alphabet", [[1], [1, 2], [1, 2**35, 2**35 + 1], [1, 2**62, 2**62 + 1]]
)
def test_merge_assigns_unique_ranks_in_sorted_order(alphabet, rank_step):
    for size in (2, 3, 4, 5, 600, 601, 602):
        block, prefixes = ranked_block(alphabet, size, rank_step)
        positions = np.arange(len(prefixes))
        ranks, _ = block.places(positions, block.records(positions))
        assert sorted(ranks) == positions.tolist()
        assert [prefixes[i] for i in np.argsort(ranks)] == sorted(prefixes)


@settings(deadline=None, database=None)
@given(TRIPLES, TRIPLES, TRIPLES)
def test_range_partitions_and_merge_counts_match_binary_search(left, right, shared):
    left, right = sorted(left + shared), sorted(right + shared)
    partition_ids = suffix_array._assign_range_partitions(
        to_columns(left), to_columns(right[::-1])
    )
    assert partition_ids.tolist() == [bisect_right(right, record) for record in left]
    counts = suffix_array._count_smaller_records(to_columns(left), to_columns(right))
    assert counts.tolist() == [bisect_left(right, record) for record in left]


@pytest.mark.parametrize("length", [1, 3, 8])
@pytest.mark.parametrize("bits", [2, 14, 25, 34])
def test_base_case_sort_orders_full_prefixes_of_wide_symbols(bits, length):
    text = random.Random(bits).choices(
        [1, 2 ** (bits - 1), 2**bits - 1], [8, 1, 1], k=500
    ) + [0]
    symbols = np.array(text)
    positions = np.arange(500)
    block = suffix_array._PrefixSortedSuffixes(0, [symbols, symbols > 0], length, bits)
    records = block.records(positions)
    ranks, _ = block.places(positions, records, len(records))
    assert sorted(ranks) == positions.tolist()
    prefixes = [text[pos : pos + length] for pos in positions]
    assert [prefixes[i] for i in np.argsort(ranks)] == sorted(prefixes)


def test_equal_suffixes_are_balanced_across_range_partitions(spark):
    symbols = np.array([1] * 1000 + [0], np.uint8)
    rows = [
        (block, encode_block_text(symbols, np.arange(1001) < 900)) for block in range(8)
    ]
    blocks_df = spark.createDataFrame(rows, "block long, text binary").coalesce(2)

    def to_batches(partition):
        yield pa.record_batch(
            [np.full(len(partition.places), partition.number), partition.places],
            ["n", "place"],
        )

    sizing = SizingConfig(range_records=200)
    tables = sort_suffixes(
        blocks_df, 8 * 1001, 27, to_batches, "n long, place long", sizing=sizing
    )
    actual = sorted(union_staged_tables(tables).collect())
    assert len(actual) == 8 * 900
    for _, partition_rows in groupby(actual, lambda row: row.n):
        ranks = [row.place for row in partition_rows]
        assert ranks == list(range(len(ranks)))
        assert len(ranks) < 4 * 200
    assert spark.conf.get("parquet.enable.dictionary", None) is None


def test_splitter_sampling_scans_only_input_blocks(spark, monkeypatch):
    original_per_block = suffix_array._per_block
    schemas = []

    def per_block_spy(blocks, func, schema):
        schemas.append(schema)
        return original_per_block(blocks, func, schema)

    def to_batches(partition):
        yield pa.record_batch({"size": [len(partition.places)]})

    monkeypatch.setattr(suffix_array, "_per_block", per_block_spy)
    symbols = np.append(np.random.default_rng(0).integers(1, 4, 900), 0)
    blocks_df = spark.createDataFrame(
        [(0, encode_block_text(symbols, symbols > 0))], ["block", "text"]
    )
    sizing = SizingConfig(range_records=200)
    tables = sort_suffixes(
        blocks_df.coalesce(1), 901, 27, to_batches, "size long", sizing=sizing
    )
    sizes = [row.size for row in union_staged_tables(tables).collect()]
    assert len(sizes) > 1 and sum(sizes) == 900
    assert schemas.count("sample binary") == 1
