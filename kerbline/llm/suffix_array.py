"""Distributed suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders).

1. Sort the triples at positions 1 and 2 modulo 3 and assign each a lexicographic name (its rank).
2. The names form a reduced text two thirds as long. Recursively sorting its suffixes ranks the
   sample suffixes.
3. Any two suffixes can then be compared by one or two symbols and a sample rank, so the remaining
   suffixes can be merged with the sample.

The text is stored in blocks. Symbol 0 terminates a string and no string spans blocks, so each block
is reduced independently. Both sorts are distributed sample sorts: blocks shuffle their records to
range partitions, which respond with names or ranks. These are consecutive and ranks are unique, so
the sample never needs a second sort. The recursion stops once a few names cover the requested
depth. Every step is materialized as a table in the shared checkpoint directory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.sql import Sql
from kerbline.llm.arrays import (
    with_tuned_allocator,
    sizes_to_offsets,
    run_start_mask,
    sort_order,
)
from kerbline.llm.frames import apply_per_target, discard, materialize, task_count
from kerbline.llm.packets import PACKET_SCHEMA, RelayGrid, gather, pack, unpack
from kerbline.scratch import StagedTable, union_staged_tables

# Each range responds with local ranks and reports their count in `n_places` on one of its packets.
_RESPONSE_SCHEMA = f"{PACKET_SCHEMA}, n_places long"
_COLLECT_RANGE_SIZES = "collect_list(IF(n_places > 0, array(sender, n_places), NULL))"
# Collect splitter samples for the next sort while writing the blocks, to avoid an extra scan.
_COLLECT_SAMPLES = "collect_list(sample)"
_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"
_CELL_BITS = 16
# A multiple of 8, so that packets carry no padding bits.
_WORD_BITS = 56
_SAMPLES_PER_RANGE = 24
_RANGES_PER_WAVE = 128

Columns = list[np.ndarray]


@dataclass(frozen=True)
class SizingConfig:
    """Partitioning settings. None of them affect the results.

    A block holds up to `block_symbols` symbols and a range partition about `range_records` records.
    `max_ranges` caps the number of ranges, which bounds the size of the splitter sample. The final
    merge is by far the largest, so it shuffles in up to `waves` passes to limit disk usage. With
    more than `max_fan_out` ranges, records are routed in two hops.
    """

    block_symbols: int = 2**18
    range_records: int = 2**18
    max_ranges: int = 2**17
    waves: int = 2
    max_fan_out: int = 2**12

    @property
    def capacity(self) -> int:
        """The maximum text length before ranges grow beyond `range_records`."""
        return self.max_ranges * self.range_records

    def per_range(self, n_records: int) -> float:
        """Return the target number of records per range, given `n_records` in total."""
        return max(self.range_records, n_records / self.max_ranges)

    def relays(self, n_records: int) -> RelayGrid:
        """Return the grid that routes `n_records` records to ranges and responses back to blocks."""
        return RelayGrid.between(ceil(n_records / self.range_records), self.max_fan_out)


@dataclass(frozen=True)
class SortedRange:
    """A range partition of the suffix array.

    Suffixes are in arrival order; `places` holds each one's unique, zero-based rank in the range.
    """

    number: int
    blocks: np.ndarray
    positions: np.ndarray
    places: np.ndarray
    carried: Columns


RangeCallback = Callable[[SortedRange], Iterable[pa.RecordBatch]]


def encode_block_text(symbols: np.ndarray, wanted: np.ndarray) -> bytes:
    """Encode a block's `text` from its symbols (below 256) and a mask of the suffixes to sort."""
    return pack([symbols, wanted])


def sort_suffixes(
    blocks: DataFrame,
    n_symbols: int,
    depth: int,
    report: RangeCallback,
    schema: str,
    carry: Callable[[np.ndarray, np.ndarray], Columns] | None = None,
    sizing: SizingConfig = SizingConfig(),
) -> list[StagedTable]:
    """Sort the selected suffixes of `blocks` (`block`, `text`) and call `report` on each range.

    Suffixes that match for `depth` symbols, or to the end of their strings, are adjacent in
    unspecified order. `carry` optionally computes payload columns for `report` from a block's
    symbols and selected positions. The returned tables hold the output of `report`; the caller is
    responsible for discarding them.
    """
    relays = sizing.relays(n_symbols)
    top_level = _RecursionLevel(
        blocks.select("block", "text"),
        _unpack_narrow,
        n_symbols,
        8,
        sizing,
        relays,
        is_top=True,
    )
    with _disable_dictionary_encoding(blocks.sparkSession):
        return _sort_level(top_level, depth, report, schema, carry)


def apply_per_block(
    blocks: DataFrame, answers: DataFrame, n_tasks: int, work: Callable, schema: str
) -> DataFrame:
    """Call `work(block, content, packets)` for each block (ID, content) and its response packets."""

    def process_group(group: pa.Table):
        is_response = group["sender"].to_numpy() >= 0
        (block_row,) = group.filter(~is_response).to_pylist()
        yield work(block_row["target"], block_row["packet"], group.filter(is_response))

    block_packets_df = blocks.toDF("target", "packet").selectExpr(
        "target", "-1L AS sender", "packet"
    )
    return apply_per_target(
        block_packets_df.unionByName(answers), n_tasks, process_group, schema
    )


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. `read` decodes a block's `text` to symbols and a suffix mask."""

    blocks: DataFrame
    read: Callable[[bytes], Columns]
    n_symbols: int
    symbol_bits: int
    sizing: SizingConfig
    relays: RelayGrid
    is_top: bool = False
    tables: Sequence[StagedTable] = ()

    @property
    def is_split(self) -> bool:
        return self.n_symbols > self.sizing.per_range(self.n_symbols)

    @property
    def n_tasks(self) -> int:
        return task_count(self.blocks, ceil(self.n_symbols / self.sizing.range_records))


@contextmanager
def _disable_dictionary_encoding(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable Parquet dictionary encoding, as blocks and packets rarely repeat."""
    previous_value = spark.conf.get(_PARQUET_DICTIONARY_KEY, None)
    spark.conf.set(_PARQUET_DICTIONARY_KEY, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_PARQUET_DICTIONARY_KEY)
        else:
            spark.conf.set(_PARQUET_DICTIONARY_KEY, previous_value)


def _unpack_narrow(packet: bytes) -> Columns:
    return unpack(packet, narrow=True)


def _per_block(blocks: DataFrame, work: Callable, schema: str) -> DataFrame:
    def process_batches(batches):
        for batch in with_tuned_allocator(batches):
            for row in batch.to_struct_array():
                yield work(**row.as_py())

    return blocks.mapInArrow(process_batches, schema)


def _sort_level(
    level: _RecursionLevel,
    depth: int,
    report: RangeCallback,
    schema: str,
    carry=None,
    **measures: Sql,
) -> list[StagedTable]:
    run_sort = partial(_sample_sort, level, report, schema, carry, measures)
    if _is_base_case(depth, is_named=bool(level.tables)):
        make_suffixes = partial(
            _PrefixSortedSuffixes, length=depth, bits=level.symbol_bits
        )
        rank_suffixes = partial(
            _PrefixSortedSuffixes.places,
            n_words=ceil(depth * level.symbol_bits / _WORD_BITS),
        )
        output_tables = run_sort(
            level.blocks,
            make_suffixes,
            rank_suffixes,
            _compute_initial_splitters(level, depth),
        )
        discard(*level.tables)
        return output_tables
    decode = level.read
    relays = level.relays
    records_per_range = level.sizing.per_range(level.n_symbols)
    rank_callback = partial(_respond_with_ranks, relays)
    rank_tables = _sort_level(
        _build_reduced_level(level, depth),
        ceil(depth / 3),
        rank_callback,
        _RESPONSE_SCHEMA,
        sizes=_COLLECT_RANGE_SIZES,
    )
    rank_offsets = _broadcast_range_offsets(rank_tables)

    def attach_ranks(block: int, text: bytes, packets: pa.Table) -> pa.RecordBatch:
        columns = decode(text)
        sample_ranks = np.zeros(len(columns[0]) * 2 // 3 + 1, np.int64)
        if len(packets):
            senders, (positions, local_ranks) = gather(packets, narrow=True)
            sample_ranks[positions] = rank_offsets.value.take(senders) + local_ranks
        ranks = pack([sample_ranks])
        candidates = _RankedSuffixes(block, columns, ranks).splitter_candidates()
        sample = _sample_splitter_candidates(block, candidates, records_per_range / 3)
        return _single_row_batch(block=block, text=text, ranks=ranks, sample=sample)

    responses_df = relays.forwarded(union_staged_tables(rank_tables).drop("n_places"))
    ranked_schema = "block long, text binary, ranks binary, sample binary"
    ranked_df = apply_per_block(
        level.blocks, responses_df, level.n_tasks, attach_ranks, ranked_schema
    )
    ranked_table = materialize(ranked_df, samples=_COLLECT_SAMPLES)
    discard(*rank_tables, *level.tables)
    splitters = _select_splitters(level, ranked_table.measures["samples"])
    output_tables = run_sort(
        ranked_table.rows.drop("sample"),
        _RankedSuffixes,
        _RankedSuffixes.places,
        splitters,
    )
    discard(ranked_table)
    return output_tables


def _is_base_case(depth: int, is_named: bool) -> bool:
    """Return whether to stop recursing. Sorting by eight names is cheaper than three more shuffles."""
    return depth <= (8 if is_named else 3)


def _single_row_batch(**values) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _respond_with_ranks(relays: RelayGrid, part: SortedRange):
    yield _answer(relays, part.number, part.blocks, [part.positions, part.places])


def _answer(
    relays: RelayGrid, number: int, blocks: np.ndarray, columns: Columns
) -> pa.RecordBatch:
    """Build a range's `_RESPONSE_SCHEMA` rows. The last of `columns` holds the local ranks."""
    packets = relays.deal(number, blocks, columns)
    rank_counts = np.zeros(len(packets), np.int64)
    rank_counts[0] = columns[-1].max() + 1
    return packets.append_column("n_places", pa.array(rank_counts))


def _broadcast_range_offsets(answers: list[StagedTable]) -> Broadcast:
    """Broadcast the first global name or rank of each range, numbered consecutively from 1."""
    range_sizes = dict(pair for table in answers for pair in table.measures["sizes"])
    offsets = sizes_to_offsets(
        [
            range_sizes.get(range_id, 0)
            for range_id in range(max(range_sizes, default=0))
        ]
    )
    return answers[0].rows.sparkSession.sparkContext.broadcast(offsets + 1)


def _take_sample_positions(values: np.ndarray, offset: int) -> np.ndarray:
    """Return the values at `offset` from positions 1 modulo 3, then from positions 2 modulo 3."""
    shifted = np.pad(values, 2)[2 + offset : 2 + offset + len(values)]
    return np.concatenate([shifted[1::3], shifted[2::3]])


def _build_reduced_block(names: np.ndarray, wanted: np.ndarray) -> Columns:
    """Lay out the names as two strings and flag the sample ranks that selected suffixes may need."""
    is_needed = (
        _take_sample_positions(wanted, 0)
        | _take_sample_positions(wanted, -1)
        | _take_sample_positions(wanted, -2)
    )
    return [
        np.insert(column, (len(wanted) + 1) // 3, 0) for column in (names, is_needed)
    ]


def _subtract_min(column: np.ndarray) -> np.ndarray:
    return column - column.min() if len(column) else column


def _take_rows(columns: Iterable[np.ndarray], rows: np.ndarray) -> Columns:
    return [column.take(rows) for column in columns]


def _distinct_triples(triples: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the sorted distinct triples, and each input triple's dense rank."""
    order = sort_order([_subtract_min(triples[0]), *triples[1:]])
    is_run_start = run_start_mask(*_take_rows(triples, order))
    dense_ranks = np.empty_like(order)
    dense_ranks[order] = np.cumsum(is_run_start) - 1
    return order.compress(is_run_start), dense_ranks


def _get_sample_triples(symbols: np.ndarray) -> Columns:
    return [_take_sample_positions(symbols, offset) for offset in range(3)]


def _build_reduced_level(level: _RecursionLevel, depth: int) -> _RecursionLevel:
    """Build the reduced text of names. Triples are deduplicated per block to avoid shuffle skew."""
    decode = level.read
    relays = level.relays
    n_symbols = ceil(level.n_symbols * 2 / 3)
    if level.is_top:
        return _RecursionLevel(
            level.blocks, _encode_byte_triples, n_symbols, 25, level.sizing, relays
        )

    splitters = _compute_initial_splitters(level, depth)
    records_per_range = level.sizing.per_range(n_symbols)

    def request_names(block: int, text: bytes) -> pa.RecordBatch:
        triples = _get_sample_triples(decode(text)[0])
        unique_triples = _take_rows(triples, _distinct_triples(triples)[0])
        return relays.deal(
            block,
            _count_smaller_records(unique_triples, splitters.value),
            unique_triples,
        )

    def assign_names(packets: pa.Table):
        range_id, (senders, triples) = packets["target"][0].as_py(), gather(
            packets, narrow=True
        )
        yield _answer(relays, range_id, senders, [_distinct_triples(triples)[1]])

    requests_df = relays.forwarded(
        _per_block(level.blocks, request_names, PACKET_SCHEMA)
    )
    n_tasks = task_count(requests_df, len(splitters.value[0]) + 1)
    response_table = materialize(
        apply_per_target(requests_df, n_tasks, assign_names, _RESPONSE_SCHEMA),
        sizes=_COLLECT_RANGE_SIZES,
    )
    name_offsets = _broadcast_range_offsets([response_table])
    name_bits = max(
        sum(size for _, size in response_table.measures["sizes"]).bit_length(), 1
    )

    def reduce_block(block: int, text: bytes, packets: pa.Table) -> pa.RecordBatch:
        symbols, wanted = decode(text)
        names = dense_ranks = _distinct_triples(_get_sample_triples(symbols))[1]
        if len(packets):
            # Names preserve order, so sorting aligns them with the distinct triples that were sent.
            senders, (local_names,) = gather(packets.sort_by("sender"))
            names = np.sort(
                name_offsets.value.take(senders) + local_names, kind="stable"
            ).take(dense_ranks)
        columns = _build_reduced_block(names, wanted)
        candidates = _get_initial_sort_keys(
            block, columns, ceil(depth / 3), name_bits, is_named=True
        )
        sample = _sample_splitter_candidates(block, candidates, records_per_range)
        return _single_row_batch(block=block, text=pack(columns), sample=sample)

    names_df = relays.forwarded(response_table.rows.drop("n_places"))
    schema = "block long, text binary, sample binary"
    reduced_table = materialize(
        apply_per_block(level.blocks, names_df, level.n_tasks, reduce_block, schema),
        samples=_COLLECT_SAMPLES,
    )
    discard(response_table)
    reduced_df = reduced_table.rows.drop("sample")
    return _RecursionLevel(
        reduced_df,
        _unpack_narrow,
        n_symbols,
        name_bits,
        level.sizing,
        relays,
        tables=[reduced_table],
    )


def _encode_byte_triples(text: bytes) -> Columns:
    """Name byte triples by packing them into order-preserving integers, which avoids a shuffle."""
    symbols, wanted = _unpack_narrow(text)
    first, second, third = (
        column.astype(np.uint32) for column in _get_sample_triples(symbols)
    )
    return _build_reduced_block((first << 16 | second << 8 | third) + 1, wanted)


def _get_initial_sort_keys(
    block: int, columns: Columns, depth: int, bits: int, is_named: bool
) -> Columns:
    """Return the keys of a block's first sort: prefixes in the base case, otherwise sample triples."""
    if _is_base_case(depth, is_named):
        return _PrefixSortedSuffixes(block, columns, depth, bits).splitter_candidates()
    return _get_sample_triples(columns[0])


def _sample_splitter_candidates(
    block: int, candidates: Columns, candidates_per_range: float
) -> bytes:
    """Return a packed random sample of a block's splitter candidates for its `sample` column."""
    n_candidates = len(candidates[0])
    rng = np.random.default_rng(block)
    sample_size = rng.binomial(
        n_candidates, min(_SAMPLES_PER_RANGE / candidates_per_range, 1)
    )
    return pack(
        _take_rows(candidates, rng.integers(max(n_candidates, 1), size=sample_size))
    )


def _compute_initial_splitters(level: _RecursionLevel, depth: int) -> Broadcast:
    """Compute the splitters for a level's first sort. Only the input blocks need an extra scan."""
    if level.tables:
        return _select_splitters(level, level.tables[0].measures["samples"])
    decode = level.read
    bits = level.symbol_bits
    records_per_range = level.sizing.per_range(level.n_symbols)

    def sample_block(block: int, text: bytes) -> pa.RecordBatch:
        candidates = _get_initial_sort_keys(
            block, decode(text), depth, bits, is_named=False
        )
        return _single_row_batch(
            sample=_sample_splitter_candidates(block, candidates, records_per_range)
        )

    sample_rows = (
        _per_block(level.blocks, sample_block, "sample binary").collect()
        if level.is_split
        else []
    )
    return _select_splitters(level, [row.sample for row in sample_rows])


def _select_splitters(level: _RecursionLevel, samples: list[bytes]) -> Broadcast:
    """Select and broadcast the boundary records that give evenly sized range partitions."""
    splitters = [np.zeros(0, np.int64)] * 4
    if level.is_split:
        columns = [
            np.concatenate(parts) for parts in zip(*map(unpack, map(bytes, samples)))
        ]
        splitters = _take_rows(
            columns, sort_order(columns)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        )
    return level.blocks.sparkSession.sparkContext.broadcast(splitters)


def _assign_range_partitions(records: Columns, splitters: Columns) -> np.ndarray:
    """Return each record's range ID: the number of splitters less than or equal to it.

    Records are bucketed by their leading bits. Only those that share a bucket with a splitter need
    a full comparison.
    """
    if not (n_splitters := len(splitters[0])):
        return np.zeros(len(records[0]), np.int64)
    shift = max(int(splitters[0].max()).bit_length() - _CELL_BITS, 0)
    range_by_bucket = sizes_to_offsets(np.bincount(splitters[0] >> shift))
    range_by_bucket[splitters[0] >> shift] = -1
    range_ids = range_by_bucket.take(records[0] >> shift, mode="clip")
    unresolved_rows = np.flatnonzero(range_ids < 0)
    order = sort_order(
        [
            np.concatenate(pair)
            for pair in zip(splitters, _take_rows(records, unresolved_rows))
        ]
    )
    splitter_counts = np.empty_like(order)
    splitter_counts[order] = np.cumsum(order < n_splitters)
    range_ids[unresolved_rows] = splitter_counts[n_splitters:]
    return range_ids


def _count_smaller_records(own: Columns, other: Columns) -> np.ndarray:
    """For each record in `own`, count the smaller records in `other`. Both must be sorted.

    A record that is out of order in its last column is treated as equal to its predecessor.
    """
    n_own = len(own[0])
    sort_keys = np.zeros(n_own + len(other[0]), np.int64)
    for column_pair in zip(own, other):
        sort_keys = _extend_sort_keys(
            sort_keys, _subtract_min(np.concatenate(column_pair))
        )
    for run in (sort_keys[:n_own], sort_keys[n_own:]):
        np.maximum.accumulate(run, out=run)
    # NumPy's stable sort detects the two sorted runs and merges them in linear time.
    return np.flatnonzero(sort_keys.argsort(kind="stable") < n_own) - np.arange(n_own)


def _extend_sort_keys(sort_keys: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Append `column` as a secondary key to `sort_keys`, which should form a few ascending runs."""
    column_bits = int(column.max(initial=0)).bit_length()
    if column_bits + len(sort_keys).bit_length() > 63:
        return _extend_sort_keys(
            _extend_sort_keys(sort_keys, column >> 32), column & 2**32 - 1
        )
    if column_bits + int(sort_keys.max(initial=0)).bit_length() > 63:
        order = sort_keys.argsort(kind="stable")
        dense_ranks = np.cumsum(run_start_mask(sort_keys.take(order)))
        sort_keys = np.empty_like(sort_keys)
        sort_keys[order] = dense_ranks
    return sort_keys << column_bits | column


def _sort_by_rank(rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Sort `rows` by their unique ranks, using direct indexing when the ranks have few gaps."""
    ranks = _subtract_min(ranks)
    if (span := int(ranks.max(initial=0)) + 1) > 4 * len(ranks):
        return rows.take(sort_order([ranks]))
    row_by_rank = np.full(span, -1)
    row_by_rank[ranks.astype(np.int64, copy=False)] = rows
    return row_by_rank.compress(row_by_rank >= 0)


def _floor_divide_by_three(positions: np.ndarray) -> np.ndarray:
    """Return `positions // 3`. Block positions fit in 32 bits, where division is much faster."""
    return (positions.astype(np.uint32) // 3).astype(np.int64)


class _PrefixSortedSuffixes:
    """A block's suffixes, ordered by their first `length` symbols (the recursion's base case).

    The symbols, `bits` bits each, are bit-packed into fixed-width words.
    """

    def __init__(self, block: int, columns: Columns, length: int, bits: int):
        symbols, wanted = columns
        self.symbols = np.pad(symbols, (0, 2))
        self.wanted = wanted != 0
        self._random = np.random.default_rng([block, len(symbols)])
        padded = np.pad(symbols, (0, length)).astype(np.int64)
        self._words = []
        free_bits = 0
        for offset in range(length):
            symbol = padded[offset : offset + len(symbols)]
            remaining_bits = bits
            while remaining_bits:
                if not free_bits:
                    self._words = [*self._words, np.zeros_like(symbol)]
                    free_bits = _WORD_BITS
                n_bits = min(remaining_bits, free_bits)
                remaining_bits = remaining_bits - n_bits
                free_bits = free_bits - n_bits
                self._words[-1] <<= n_bits
                self._words[-1] |= (
                    symbol
                    if n_bits == bits
                    else symbol >> remaining_bits & (1 << n_bits) - 1
                )

    def _lots(self, positions: np.ndarray) -> np.ndarray:
        """Return a random salt for the sort key, which spreads equal suffixes across ranges."""
        return self._random.integers(2**10, size=len(positions))

    def splitter_candidates(self) -> Columns:
        positions = np.flatnonzero(self.wanted)
        return [*self.records(positions), self._lots(positions)]

    def ranges(self, splitters: Columns) -> np.ndarray:
        return _assign_range_partitions(self.splitter_candidates(), splitters)

    def records(self, positions: np.ndarray) -> Columns:
        return _take_rows(self._words, positions)

    @staticmethod
    def places(
        positions: np.ndarray, records: Columns, n_words: int
    ) -> tuple[np.ndarray, Columns]:
        """Return each suffix's rank within its range, along with the payload columns.

        The first word orders most suffixes. Only tie groups that differ in a later word are re-sorted.
        """
        order = sort_order([_subtract_min(records[0])])
        first_word, *other_words = _take_rows(records[:n_words], order)
        is_group_start = run_start_mask(first_word)
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(order) + 1, bool)
        needs_sort[
            group_ids.compress(
                run_start_mask(first_word, *other_words) & ~is_group_start
            )
        ] = True
        unresolved_rows = np.flatnonzero(needs_sort.take(group_ids))
        order[unresolved_rows] = order[
            unresolved_rows[
                sort_order(_take_rows([group_ids, *other_words], unresolved_rows))
            ]
        ]
        local_ranks = np.empty_like(positions)
        local_ranks[order] = np.arange(len(order))
        return local_ranks, records[n_words:]


class _RankedSuffixes:
    """A block's suffixes, ordered by up to two symbols and the rank of a sample suffix."""

    def __init__(self, block: int, columns: Columns, ranks: bytes):
        symbols, wanted = columns
        self.symbols = np.pad(symbols, (0, 2))
        self.wanted = wanted != 0
        (sample_ranks,), n_mod1 = _unpack_narrow(ranks), (len(self.wanted) + 1) // 3
        # Ranks at positions 1 and 2 modulo 3. Each ends in a 0 sentinel for the position past the block.
        self.ones, self.twos = np.split(np.pad(sample_ranks, (0, 1)), [n_mod1 + 1])

    def splitter_candidates(self) -> Columns:
        """Return keys for the suffixes at 1 modulo 3, sufficient to compare them to any suffix."""
        return _take_rows(
            [self.ones, self.symbols[1::3], self.twos],
            np.flatnonzero(self.wanted[1::3]),
        )

    def ranges(self, splitters: Columns) -> np.ndarray:
        rank, symbol, next_rank = splitters[:3]
        range_ids = np.empty(len(self.wanted), np.int64)
        for residue, keys, splitter_keys in (
            (0, [self.symbols[::3], self.ones], [symbol, next_rank]),
            (1, [self.ones], [rank]),
            (2, [self.twos], [rank]),
        ):
            selected_rows = np.flatnonzero(self.wanted[residue::3])
            range_ids[residue::3][selected_rows] = _assign_range_partitions(
                _take_rows(keys, selected_rows), splitter_keys
            )
        return range_ids[self.wanted]

    def records(self, positions: np.ndarray) -> Columns:
        """Return each suffix's first two symbols and the ranks at its next positions 1 and 2 modulo 3."""
        symbols = _take_rows([self.symbols, self.symbols[1:]], positions)
        return [
            *symbols,
            self.ones.take(_floor_divide_by_three(positions + 1)),
            self.twos.take(_floor_divide_by_three(positions)),
        ]

    @staticmethod
    def places(positions: np.ndarray, records: Columns) -> tuple[np.ndarray, Columns]:
        """Sort the suffixes at 0 modulo 3 and merge them with the rank-ordered sample suffixes.

        The local rank of such a suffix is the number of preceding suffixes across all three residues.
        The comparisons can only be inconsistent for suffixes that are equal to the full depth.
        """
        first_symbol, second_symbol, rank_mod1, rank_mod2, *payload = records
        residues = (positions - _floor_divide_by_three(positions) * 3).astype(np.uint8)
        mod0_rows = np.flatnonzero(residues == 0)
        sample_rows = np.flatnonzero(residues != 0)
        mod0_rows = mod0_rows.take(
            sort_order(
                [*map(_subtract_min, _take_rows([first_symbol, rank_mod1], mod0_rows))]
            )
        )
        sample_rows = _sort_by_rank(
            sample_rows, np.where(residues == 1, rank_mod1, rank_mod2).take(sample_rows)
        )
        is_mod1 = residues.take(sample_rows) == 1
        mod0_local_ranks = np.arange(len(mod0_rows))
        for mod0_key, other_rows, other_key in (
            (
                (first_symbol, rank_mod1),
                sample_rows.compress(is_mod1),
                (first_symbol, rank_mod2),
            ),
            (
                (first_symbol, second_symbol, rank_mod2),
                sample_rows.compress(~is_mod1),
                (first_symbol, second_symbol, rank_mod1),
            ),
        ):
            mod0_local_ranks += _count_smaller_records(
                _take_rows(mod0_key, mod0_rows), _take_rows(other_key, other_rows)
            )
        local_ranks = np.empty_like(positions)
        is_unassigned = np.ones(len(positions), bool)
        local_ranks[mod0_rows], is_unassigned[mod0_local_ranks] = (
            mod0_local_ranks,
            False,
        )
        local_ranks[sample_rows] = np.flatnonzero(is_unassigned)
        return local_ranks, payload


def _sample_sort(
    level: _RecursionLevel,
    report: RangeCallback,
    schema: str,
    carry,
    measures: dict[str, Sql],
    blocks: DataFrame,
    kind: Callable[..., _PrefixSortedSuffixes | _RankedSuffixes],
    places_of: Callable[[np.ndarray, Columns], tuple[np.ndarray, Columns]],
    splitters: Broadcast,
) -> list[StagedTable]:
    """Range-partition the selected suffixes, sort each partition, and write one table per wave."""
    decode = level.read
    relays = level.relays
    n_ranges = len(splitters.value[0]) + 1
    n_waves = (
        min(ceil(n_ranges / _RANGES_PER_WAVE), level.sizing.waves)
        if level.is_top
        else 1
    )
    ranges_per_wave = ceil(n_ranges / n_waves)

    def sort_range(packets: pa.Table):
        senders, (positions, *records) = gather(packets, narrow=True)
        local_ranks, payload = places_of(positions, records)
        range_id = packets["target"][0].as_py()
        payload = [column.astype(np.int64, copy=False) for column in payload]
        return report(SortedRange(range_id, senders, positions, local_ranks, payload))

    def run_wave(first_range: int) -> StagedTable:
        def partition_block(block: int, text: bytes, **extra_columns) -> pa.RecordBatch:
            suffixes = kind(block, decode(text), **extra_columns)
            range_ids = suffixes.ranges(splitters.value)
            wave_rows = np.flatnonzero(
                (range_ids >= first_range) & (range_ids < first_range + ranges_per_wave)
            )
            positions, range_ids = _take_rows(
                [np.flatnonzero(suffixes.wanted), range_ids], wave_rows
            )
            payload = (
                carry(suffixes.symbols.astype(np.int64), positions) if carry else []
            )
            return relays.deal(
                block, range_ids, [positions, *suffixes.records(positions), *payload]
            )

        n_tasks = task_count(blocks, min(ranges_per_wave, n_ranges - first_range))
        packets_df = relays.forwarded(
            _per_block(blocks, partition_block, PACKET_SCHEMA)
        )
        return materialize(
            apply_per_target(packets_df, n_tasks, sort_range, schema), **measures
        )

    return [
        run_wave(first_range) for first_range in range(0, n_ranges, ranges_per_wave)
    ]
