"""Removal of repeated substrings with a suffix array (after Lee et al., 2022).

A window of `width` bytes is repeated if and only if its suffix shares a prefix of that length with
a neighbour in the suffix array. Sorting shuffles about twenty bytes per suffix per level, so two
filters shrink the sort input without changing the result:

- Identical texts are deduplicated.
- Every window has an anchor (minimizer), its substring with the lowest hash, and equal windows have
  equal anchors. Windows whose anchor occurs once in the corpus are unique and can be skipped.

Neighbouring windows are compared by 64-bit hashes. Because only neighbours are compared, the error
probability is about 2**-64 per window, regardless of the number of windows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from kerbline.functions.sql import Sql
from kerbline.llm.arrays import (
    array_from_offsets,
    distinct,
    flatten_to_bytes,
    with_tuned_allocator,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_start_mask,
    slice_bounds,
    slice_text_batches,
    window_hashes,
)
from kerbline.llm.frames import (
    TEXT_KEY,
    apply_per_target,
    bloom_anti_join,
    discard,
    bloom_semi_join,
    materialize,
    task_count,
)
from kerbline.llm.packets import PACKET_SCHEMA, RelayGrid, gather, pack, unpack
from kerbline.llm.suffix_array import (
    SizingConfig,
    SortedRange,
    apply_per_block,
    encode_block_text,
    sort_suffixes,
)
from kerbline.operators.frames import (
    first_per_key,
    repartition_small_input,
    summarise,
    union,
    with_column_evaluated_once,
)
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable, union_staged_tables

_TEXT_BYTES = "binary(coalesce(text, ''))"
_SPAN_SCHEMA = "text_no long, start long, end long"
_WINDOWS_IN_CACHE = 2**15
# Block ids start at the partition id times this prime, so any modulus distributes them evenly.
_BLOCKS_PER_TASK = 1_000_003


def remove_repeats(
    docs: DataFrame, width: int = 200, sizing: SizingConfig = SizingConfig()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `width`-byte substring that occurs more than once.

    For each row of `docs` (`doc_id`, `text`), return `doc_id`, `n_bytes`, `spans` (the `start` and
    `end` of the maximal removed runs) and `kept`, the remaining bytes. All occurrences are removed,
    including those that overlap or are in the same document. Matches never cross documents.

    Null text is treated as empty. Every row is a separate document, with or without an id, so
    duplicate rows match each other. Very long texts are split into overlapping regions and sorted
    across tasks, with the same result. Other columns are ignored, and empty input returns no rows.
    """
    keyed_df = docs.selectExpr(
        "doc_id", f"{_TEXT_BYTES} AS bytes", f"{TEXT_KEY} AS key"
    )
    spans_df = find_repeated_spans(docs, width, sizing)
    affected_keys = materialize(spans_df.select("key"))
    # Prefilter with a Bloom filter so the join only shuffles texts that may contain repeats.
    joined_df = skew_safe_join(
        bloom_semi_join(keyed_df, affected_keys, "key"), spans_df, ["key"], "left"
    )
    return union(
        [joined_df, bloom_anti_join(keyed_df, affected_keys, "key")]
    ).selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"IF(spans IS NULL, bytes, binary(array_join({_kept_pieces()}, ''))) AS kept",
    )


def strip_repeats(
    docs: DataFrame,
    width: int = 200,
    sizing: SizingConfig = SizingConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Return all columns of `docs`, with the spans found by `remove_repeats` removed from `text`.

    A character partly covered by a span is removed entirely. Rows whose text is fully removed are
    dropped; rows without repeats are unchanged, even if the text is null or empty. If `docs` has
    `length_column`, it is updated to the new character count wherever the text changes.
    """
    keyed_df = docs.select(struct("*").alias("row"), expr(TEXT_KEY).alias("key"))
    joined_df = skew_safe_join(
        keyed_df, find_repeated_spans(docs, width, sizing), ["key"], "left"
    )
    joined_df = with_column_evaluated_once(
        joined_df, "bytes", "IF(spans IS NULL, NULL, binary(row.text))"
    )
    pieces_expr = _kept_pieces(
        _nearest_char_boundary("a", "+"), _nearest_char_boundary("b", "-")
    )
    stripped_df = with_column_evaluated_once(
        joined_df, "rest", f"array_join({pieces_expr}, '')"
    ).filter("NOT rest <=> ''")
    updated_row = col("row").withField("text", coalesce("rest", "row.text"))
    if length_column in docs.columns:
        length = F.length("rest").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(
            length_column, coalesce(length, col("row")[length_column])
        )
    return stripped_df.select(updated_row.alias("row")).select("row.*")


def _kept_pieces(start: Sql = "a", end: Sql = "b") -> Sql:
    """Build SQL for the `bytes` in each gap [`a`, `b`) of `spans`, as possibly invalid UTF-8."""
    slice_lambda = (
        f"(a, b) -> string(substr(bytes, int({start}) + 1, int({end} - {start})))"
    )
    return f"zip_with(array(0L) || spans.end, spans.start || array(length(bytes)), {slice_lambda})"


def _nearest_char_boundary(offset: Sql, direction: str) -> Sql:
    """Build SQL that moves `offset` in `direction` to the nearest character boundary in `bytes`."""
    when_clauses = " ".join(
        f"WHEN substr(bytes, int({offset} {direction} {n}) + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {n}"
        for n in range(3)
    )
    return f"({offset} {direction} CASE {when_clauses} ELSE 3 END)"


def find_repeated_spans(docs: DataFrame, width: int, sizing: SizingConfig) -> DataFrame:
    """Return the `key` and sorted maximal repeated `spans` of each distinct text with repeats."""
    if not 1 <= width <= sizing.block_symbols // 2:
        raise ValueError("width must be at least 1, and at most half a block")
    eligible_df = repartition_small_input(
        docs.select("text").filter(f"octet_length(text) >= {width}")
    )
    keyed_df = eligible_df.selectExpr(f"{TEXT_KEY} AS key", f"{_TEXT_BYTES} AS text")
    texts = _compute_anchors(keyed_df, width)
    text_stats = _summarise_distinct_texts(texts)
    duplicate_keys = materialize(text_stats.rows.filter("copies > 1").select("key"))
    n_ranges = text_stats.measures["n_stretches"]
    shared_ranges = _find_shared_anchor_ranges(
        _deduplicate_texts(texts.rows, duplicate_keys), n_ranges, width, sizing
    )
    discard(texts, duplicate_keys)

    # Equal windows have equal anchors, so input too large for one sort is partitioned by anchor.
    n_sorts = max(ceil((shared_ranges.measures["size"] or 0) / sizing.capacity), 1)
    blocks = _build_blocks(
        keyed_df, text_stats.rows, shared_ranges, n_sorts, width, sizing
    )
    sort_sizes = summarise(blocks.rows, ["sort"], size="sum(size)").collect() or [
        (0, 0)
    ]
    run_tables = [
        _find_repeated_runs(
            blocks.rows.filter(f"sort = {sort_id}"), size, width, sizing
        )
        for sort_id, size in sort_sizes
    ]

    runs_df = _merge_spans(union_staged_tables(run_tables), ["text_no"])
    spans_expr = (
        "IF(copies > 1, array(struct(0L AS start, size AS end)), runs) AS spans"
    )
    affected_df = text_stats.rows.join(runs_df, "text_no", "left").filter(
        "copies > 1 OR runs IS NOT NULL"
    )
    result_df = materialize(affected_df.selectExpr("key", spans_expr)).rows
    discard(shared_ranges, text_stats, blocks, *run_tables)
    return result_df


def _merge_spans(spans_df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's spans (`start`, `end`) into maximal `runs`. Spans must not be nested."""
    grouped_df = summarise(
        spans_df, keys, runs="sort_array(collect_list(struct(start, end)))"
    )
    starts_expr = (
        "filter(runs, (run, i) -> i = 0 OR get(runs, i - 1).end < run.start).start"
    )
    ends_expr = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.end < get(runs, i + 1).start).end"
    return grouped_df.selectExpr(
        *keys,
        f"zip_with({starts_expr}, {ends_expr}, (a, b) -> struct(a AS start, b AS end)) AS runs",
    )


def _compute_anchors(keyed_df: DataFrame, width: int) -> StagedTable:
    """Assign each text an id and compute its anchor ranges: runs of windows sharing an anchor."""

    def compute_partition_anchors(batches):
        for batch in slice_text_batches(batches):
            data, offsets = flatten_to_bytes(batch["text"])
            text_indices, starts, anchors = _find_anchor_ranges(data, offsets, width)
            range_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": np.diff(offsets),
                    "n_stretches": np.diff(range_offsets),
                    "anchors": array_from_offsets(
                        anchors, 8 * range_offsets, pa.binary()
                    ),
                    "starts": array_from_offsets(
                        starts.astype(np.int32), 4 * range_offsets, pa.binary()
                    ),
                }
            )

    schema = "key binary, size long, n_stretches long, anchors binary, starts binary"
    anchors_df = keyed_df.mapInArrow(compute_partition_anchors, schema)
    return materialize(
        anchors_df.selectExpr("*", "monotonically_increasing_id() AS text_no")
    )


def _summarise_distinct_texts(texts: StagedTable) -> StagedTable:
    """Return each distinct text's sizes, number of `copies` and lowest `text_no`."""
    min_aggs = {name: f"min({name})" for name in ("text_no", "size", "n_stretches")}
    stats_df = summarise(texts.rows, ["key"], copies="count(*)", **min_aggs)
    return materialize(stats_df, n_stretches="nvl(sum(n_stretches), 0)")


def _deduplicate_texts(texts_df: DataFrame, duplicate_keys: StagedTable) -> DataFrame:
    """Keep one row per text, shuffling only the rows that may match `duplicate_keys`."""
    deduplicated_df = first_per_key(
        bloom_semi_join(texts_df, duplicate_keys, "key"), ["key"], "text_no"
    )
    return union([deduplicated_df, bloom_anti_join(texts_df, duplicate_keys, "key")])


def _find_anchor_ranges(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, first window and anchor hash of each range in concatenated texts."""
    change_points, anchor_positions, hashes = _find_anchor_changes(data, width)
    starts = distinct(
        np.concatenate([change_points[run_start_mask(anchor_positions)], offsets[:-1]])
    )
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + width <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = hashes[np.searchsorted(change_points, starts, side="right") - 1]
    # Periodic text yields many consecutive ranges with one anchor. Two suffice to mark it shared.
    is_run_start = run_start_mask(text_indices, anchors)
    keep_mask = is_run_start | np.roll(is_run_start, 1)
    return (
        text_indices[keep_mask],
        (starts - offsets[text_indices])[keep_mask],
        anchors[keep_mask],
    )


def _find_anchor_changes(data: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Return the windows where the anchor may change, with each anchor's position and hash."""
    anchor_bytes = ceil(width * 5 / 8)
    chunk_results = []
    n_candidates = width - anchor_bytes + 1
    for start in range(0, len(data) - width + 1, _WINDOWS_IN_CACHE):
        hashes = window_hashes(
            data[start : start + _WINDOWS_IN_CACHE + width - 1], anchor_bytes
        )
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered = n_covered + step
        change_points = np.flatnonzero(run_start_mask(rolling_min))
        anchor_positions = (rolling_min[change_points] & 2**32 - 1).view(np.int64)
        chunk_results.append(
            (start + change_points, start + anchor_positions, hashes[anchor_positions])
        )
    return map(np.concatenate, zip(*chunk_results))


def _find_shared_anchor_ranges(
    texts_df: DataFrame, n_ranges: int, width: int, sizing: SizingConfig
) -> StagedTable:
    """Return the ranges whose anchor occurs more than once, with their total bytes as `size`.

    Ranges are shuffled by anchor. To avoid skew from hot anchors, a sender with several ranges for
    one anchor flags them all as shared, routes one by anchor and spreads the rest across groups.
    """
    n_groups = max(ceil(n_ranges / sizing.range_records), 1)
    relays = sizing.relays(n_ranges)

    def route_batch(sender_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors, offsets = flatten_to_bytes(batch["anchors"])
        anchors = anchors.view(np.int64)
        row_indices = offsets_to_segment_ids(offsets // 8)
        starts = flatten_to_bytes(batch["starts"])[0].view(np.int32)
        ends = np.roll(starts, -1)
        ends[offsets[1:] // 8 - 1] = batch["size"].to_numpy() - width + 1
        is_first, is_shared = _first_and_duplicate_masks(anchors)
        targets = np.where(is_first, anchors, np.arange(len(row_indices))) % n_groups
        text_ids = batch["text_no"].to_numpy()[row_indices]
        return relays.deal(
            sender_id, targets, [text_ids, anchors, starts, ends - starts, is_shared]
        )

    def route_partition(batches):
        sender_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
        for batch in with_tuned_allocator(batches):
            for start, end in slice_bounds(batch["size"].to_numpy(), width * 2**16):
                yield route_batch(next(sender_ids), batch.slice(start, end - start))

    def filter_shared_ranges(packets: pa.Table):
        text_ids, anchors, starts, sizes, is_flagged = gather(packets)[1]
        shared_indices = np.flatnonzero(
            is_flagged | _first_and_duplicate_masks(anchors)[1]
        )
        columns = [
            column[shared_indices]
            for column in (text_ids, starts, starts + sizes, anchors)
        ]
        yield pa.record_batch(columns, ["text_no", "start", "end", "anchor"])

    packets_df = relays.forwarded(
        texts_df.drop("key").mapInArrow(route_partition, PACKET_SCHEMA)
    )
    shared_df = apply_per_target(
        packets_df,
        task_count(packets_df, n_groups),
        filter_shared_ranges,
        f"{_SPAN_SCHEMA}, anchor long",
    )
    return materialize(shared_df, size=f"sum(end - start + {width})")


def _first_and_duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one representative of each distinct value, and for all duplicated values."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_first, is_duplicate = np.empty((2, len(values)), bool)
    is_first[order], is_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, is_duplicate


def _build_blocks(
    keyed_df: DataFrame,
    text_stats_df: DataFrame,
    shared_ranges: StagedTable,
    n_sorts: int,
    width: int,
    sizing: SizingConfig,
) -> StagedTable:
    """Extract the text of the shared ranges once for all sorts and pack it into blocks.

    Adjacent ranges are merged into regions. A block's `layout` maps its regions to their sources.
    """
    ranges_df = shared_ranges.rows.selectExpr("*", f"pmod(anchor, {n_sorts}) AS sort")
    merged_df = _merge_spans(ranges_df, ["text_no", "sort"])
    keyed_runs = materialize(
        merged_df.join(text_stats_df.select("text_no", "key"), "text_no")
    )
    sources_df = first_per_key(
        bloom_semi_join(keyed_df, keyed_runs, "key"), ["key"], "key"
    )
    max_windows = sizing.block_symbols - width
    runs_df = sources_df.join(keyed_runs.rows, "key").selectExpr(
        "sort", "text_no", "text", "inline(runs)"
    )
    regions_df = runs_df.selectExpr(
        "*", f"explode(sequence(start, end - 1, {max_windows})) first"
    ).selectExpr(
        "sort",
        "text_no",
        "first",
        f"substr(text, int(first) + 1, int(least(end - first, {max_windows})) + {width - 1}) AS text",
    )
    if n_sorts > 1:
        tasks_per_sort = task_count(
            regions_df, ceil(sizing.capacity / sizing.block_symbols)
        )
        salt = expr(f"pmod(xxhash64(text_no, first), {tasks_per_sort})")
        regions_df = regions_df.repartition(
            n_sorts * tasks_per_sort, "sort", salt
        ).sortWithinPartitions("sort")

    def build_partition_blocks(batches):
        first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
        for block_id, regions in enumerate(
            _batch_regions_by_block(batches, sizing.block_symbols), first_block_id
        ):
            yield _build_block(block_id, regions, width)

    schema = "sort long, block long, text binary, layout binary, size long"
    blocks = materialize(
        regions_df.mapInArrow(build_partition_blocks, schema), *["sort"] * (n_sorts > 1)
    )
    discard(keyed_runs)
    return blocks


def _batch_regions_by_block(batches, max_symbols: int) -> Iterator[pa.RecordBatch]:
    """Rebatch regions ordered by `sort` so that each batch has one `sort` and fits in a block."""
    pending = []
    for batch in filter(len, with_tuned_allocator(batches)):
        regions = pa.concat_batches([*pending, batch])
        sort_ids, start = regions["sort"].to_numpy(), 0
        offsets = sizes_to_offsets(pc.binary_length(regions["text"]).to_numpy() + 1)
        while True:
            max_end = (
                np.searchsorted(offsets, offsets[start] + max_symbols, side="right") - 1
            )
            end = min(max_end, np.searchsorted(sort_ids, sort_ids[start], side="right"))
            if end == len(regions):
                break
            yield regions.slice(start, end - start)
            start = end
        pending = [regions.slice(start)]
    yield from pending


def _build_block(block_id: int, regions: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(regions["text"])
    starts = offsets[:-1] + np.arange(len(regions))
    # UTF-8 never contains 0xFF, so adding one frees the symbol 0 for use as a region terminator.
    symbols = np.insert(data + np.uint8(1), offsets[1:], 0)
    is_window_start = np.zeros(len(symbols), bool)
    is_window_start[ranges(starts, np.diff(offsets) - width + 1)] = True
    return pa.record_batch(
        {
            "sort": regions["sort"][:1],
            "block": [block_id],
            "text": [encode_block_text(symbols, is_window_start)],
            "layout": [
                pack(
                    [regions["text_no"].to_numpy(), regions["first"].to_numpy(), starts]
                )
            ],
            "size": [len(symbols)],
        }
    )


def _find_repeated_runs(
    blocks_df: DataFrame, size: int, width: int, sizing: SizingConfig
) -> StagedTable:
    """Sort the blocks' suffixes and return the byte spans covered by runs of repeated windows."""
    if not size:
        return materialize(
            blocks_df.selectExpr("block AS text_no", "size AS start", "size AS end")
        )

    def hash_prefixes(symbols: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
        return [window_hashes(symbols, width).view(np.int64)[positions]]

    def build_spans(block_id: int, layout: bytes, packets: pa.Table) -> pa.RecordBatch:
        text_ids, text_offsets, block_offsets = unpack(layout)
        positions = gather(packets)[1][0] if len(packets) else block_offsets[:0]
        repeated_positions = np.flatnonzero(np.bincount(positions) > 0)
        is_run_start = run_start_mask(
            repeated_positions - np.arange(len(repeated_positions))
        )
        starts = repeated_positions[is_run_start]
        ends = repeated_positions[np.roll(is_run_start, -1)] + width
        region_indices = np.searchsorted(block_offsets, starts, side="right") - 1
        shift = (text_offsets - block_offsets)[region_indices]
        return pa.record_batch(
            {
                "text_no": text_ids[region_indices],
                "start": starts + shift,
                "end": ends + shift,
            }
        )

    schema = f"{PACKET_SCHEMA}, prefix long"
    relays = sizing.relays(size)
    compare = partial(_compare_neighbours, relays)
    packet_tables = sort_suffixes(
        blocks_df, size, width, compare, schema, hash_prefixes, sizing
    )
    packets_df = union_staged_tables(packet_tables)
    boundary_df = packets_df.filter("prefix IS NOT NULL")
    duplicate_prefixes_df = boundary_df.groupBy("prefix").count().filter("count > 1")
    boundary_matches_df = boundary_df.join(duplicate_prefixes_df, "prefix", "left_semi")
    repeated_df = relays.forwarded(
        packets_df.filter("prefix IS NULL")
        .unionByName(boundary_matches_df)
        .drop("prefix")
    )
    n_tasks = task_count(packets_df, ceil(size / sizing.block_symbols))
    layouts_df = blocks_df.select("block", "layout")
    spans = materialize(
        apply_per_block(layouts_df, repeated_df, n_tasks, build_spans, _SPAN_SCHEMA)
    )
    discard(*packet_tables)
    return spans


def _compare_neighbours(
    relays: RelayGrid, part: SortedRange
) -> Iterator[pa.RecordBatch]:
    """Yield packets, routed by block, for the suffixes whose prefix hash matches a neighbour's.

    The first and last suffixes have a neighbour in another range, so they are emitted with their
    `prefix` hash to be compared later.
    """
    order = np.empty_like(part.places)
    order[part.places] = np.arange(len(order))
    (prefix_hashes,) = part.carried
    matches_previous = ~run_start_mask(prefix_hashes.take(order))
    is_repeated = np.empty_like(matches_previous)
    is_repeated[order] = matches_previous | np.roll(matches_previous, -1)
    packets = relays.deal(
        part.number, part.blocks[is_repeated], [part.positions[is_repeated]]
    )
    yield packets.append_column("prefix", pa.nulls(len(packets), pa.int64()))
    for boundary in {order[0], order[-1]}:
        packet = relays.deal(
            part.number, part.blocks[[boundary]], [part.positions[[boundary]]]
        )
        yield packet.append_column("prefix", pa.array(prefix_hashes[[boundary]]))
