"""Benchmark decontamination: find benchmark items in documents by approximate string matching.

An item with an error budget of k edits is split into k + 1 pieces. By the pigeonhole principle, any
passage within the budget contains one piece unchanged. An Aho-Corasick automaton finds all pieces
in a single pass over a text, and Myers' bit-parallel edit distance verifies the window around each hit.

A benchmark too large to broadcast stays distributed. The texts, still scanned once, are then probed
against a Bloom filter of its pieces, and the hits are joined to the pieces and verified the same way.
"""

import logging
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, inline, struct

from kerbline.llm.frames import (
    TEXT,
    TEXT_KEY,
    expensive_udf,
    discard,
    select_document_texts,
    broadcast_if_small,
    materialize,
)
from kerbline.llm.piece_filter import PieceFilter, build_piece_filter, piece_fingerprint
from kerbline.operators.frames import repartition_small_input, summarise
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable

log = logging.getLogger(__name__)

_ITEMS_REPORTED, _ITEMS_REMEMBERED = 10, 2**14
_MATCHES_TYPE = "array<struct<item_id: long, edit_distance: int, error_budget: int>>"
# Unicode character name prefixes of scripts that don't separate words with spaces.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds for leak detection. Texts are compared lowercased, with whitespace collapsed.

    An item may differ by `error_percent` of its characters, rounded down. Items under `min_chars`
    characters would then match by chance, so they must match exactly and on word boundaries. A
    benchmark of up to `block_chars` characters is broadcast, and a larger one is joined; the results
    are the same.
    """

    error_percent: int = 10
    min_chars: int = 20
    block_chars: int = 2**21

    def __post_init__(self):
        if not 0 <= self.error_percent < 50 or self.min_chars < 1:
            raise ValueError("error_percent must be 0 to 49, and min_chars at least 1")

    def budget(self, item: str) -> int:
        """Return the maximum edit distance allowed for a normalised item."""
        return (
            len(item) * self.error_percent // 100 if len(item) >= self.min_chars else 0
        )

    def pieces(self, item: str) -> Iterator[tuple[int, str]]:
        """Yield the offset and text of each piece of a normalised item."""
        return (
            (start, item[start:end])
            for start, end in _even_split_bounds(item, self.budget(item) + 1)
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a row per document (`doc_id`, `text`) and benchmark item (`item_id`, `text`) found in it.

    The output columns are `doc_id`, `item_id`, `edit_distance` (the minimum over all passages) and
    `error_budget`. The documents are scanned once, regardless of the size of the benchmark.

    Null and empty texts match nothing, and very long ones are searched in full. Items are
    deduplicated, documents are not, and null ids are passed through. Other columns are
    ignored. If either input is empty, so is the result.
    """
    return _match_benchmark(select_document_texts(docs), benchmark, matching)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs`, with all their columns, for which `find_leaks` finds no match.

    The items that drop the most documents are logged, since one common word can empty a corpus.
    """
    texts = repartition_small_input(docs.select("text")).selectExpr(
        f"{TEXT_KEY} AS key", f"{TEXT} AS text"
    )
    leaks = materialize(
        _match_benchmark(texts, benchmark, matching).select("key", "item_id")
    )
    if leaks.count:
        item_counts = (
            leaks.rows.groupBy("item_id").count().orderBy(desc("count"), "item_id")
        )
        log.warning(
            "Documents dropped per item, at most: %s",
            dict(item_counts.take(_ITEMS_REPORTED)),
        )
    leaked_keys = materialize(leaks.rows.select("key").distinct())
    discard(leaks)
    keyed_docs = docs.select(struct("*").alias("row"), expr(TEXT_KEY).alias("key"))
    return skew_safe_join(
        keyed_docs, broadcast_if_small(leaked_keys), ["key"], "left_anti"
    ).select("row.*")


def _match_benchmark(
    texts: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return a row per text and matching item, keeping all columns of `texts` except `text`."""
    items = benchmark.selectExpr("bigint(item_id) AS item_id", f"{TEXT} AS text")
    items = materialize(
        items.filter("text != ''").distinct(), chars="nvl(sum(length(text)), 0)"
    )
    can_broadcast = items.measures["chars"] <= matching.block_chars
    leaks = (_match_by_broadcast if can_broadcast else _match_by_join)(
        texts, items, matching
    )
    discard(items)
    return leaks


def _match_by_broadcast(
    texts: DataFrame, items: StagedTable, matching: MatchConfig
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(
        list(map(tuple, items.rows.collect()))
    )
    fields = {
        "item_id": pa.int64(),
        "edit_distance": pa.int32(),
        "error_budget": pa.int32(),
    }

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(broadcast_items.value, matching)
        for batch in batches:
            yield pa.array(
                [index.matches(t.as_py()) for t in batch], pa.list_(pa.struct(fields))
            )

    return texts.select(
        *texts.drop("text").columns,
        inline(expensive_udf(match_batches, _MATCHES_TYPE)("text")),
    )


def _match_by_join(
    texts: DataFrame, items: StagedTable, matching: MatchConfig
) -> DataFrame:
    split_items = _split_items(items.rows, matching)
    pieces = split_items.rows.selectExpr("item_no", "inline(pieces)")
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        vars(build_piece_filter(pieces))
    )
    passthrough_cols = texts.drop("text").columns

    def probe_filter(batch: pa.Array) -> pa.Array:
        normalised = [normalise_text(text.as_py()) for text in batch]
        hits = PieceFilter(**broadcast_filter.value).hits(normalised)
        return pa.StructArray.from_arrays(
            [pa.array(normalised, pa.string()), hits], ["text", "hits"]
        )

    def verify_candidates(
        item_batch: pa.Array, text_batch: pa.Array, positions: pa.Array
    ) -> pa.Array:
        verifier = _MatchVerifier(matching)
        rows = zip(item_batch, text_batch, positions)
        distances = (
            verifier.distance(*(value.as_py() for value in row)) for row in rows
        )
        return pa.array(distances, pa.int32())

    probe_udf = expensive_udf(
        probe_filter, "text string, hits array<struct<at: long, fingerprint: long>>"
    )
    probed = texts.select(*passthrough_cols, probe_udf("text").alias("found")).filter(
        "size(found.hits) > 0"
    )
    hit_texts = materialize(
        probed.selectExpr(
            *passthrough_cols, "found.*", "monotonically_increasing_id() text_no"
        )
    )
    candidates = summarise(
        skew_safe_join(
            hit_texts.rows.selectExpr("text_no", "inline(hits)"),
            pieces,
            ["fingerprint"],
        ),
        ["text_no", "item_no"],
        places="sort_array(collect_set(at - offset))",
    )
    pairs = skew_safe_join(
        candidates, split_items.rows.drop("pieces"), ["item_no"]
    ).join(hit_texts.rows, "text_no")
    scored = pairs.withColumn(
        "edit_distance",
        expensive_udf(verify_candidates, "int")("item", "text", "places"),
    )
    leaks = scored.filter("edit_distance <= error_budget").selectExpr(
        *passthrough_cols,
        "explode(item_ids) AS item_id",
        "edit_distance",
        "error_budget",
    )
    leaks = materialize(leaks).rows
    discard(split_items, hit_texts)
    return leaks


def _split_items(items: DataFrame, matching: MatchConfig) -> StagedTable:
    """Stage each distinct normalised `item` with its `item_no`, `item_ids`, `error_budget` and `pieces`."""
    piece_type = pa.struct(
        {"offset": pa.int64(), "length": pa.int64(), "fingerprint": pa.int64()}
    )

    def normalise(texts: pa.Array) -> pa.Array:
        return pa.array([normalise_text(text.as_py()) for text in texts], pa.string())

    def split_batch(batch: pa.Array) -> pa.Array:
        pieces = (matching.pieces(item.as_py()) for item in batch)
        records = [
            [(offset, len(p), piece_fingerprint(p)) for offset, p in item_pieces]
            for item_pieces in pieces
        ]
        return pa.array(records, pa.list_(piece_type))

    normalised = items.select(
        "item_id", expensive_udf(normalise, "string")("text").alias("item")
    )
    ids_expr = "collect_set(struct(item_id)).item_id"
    distinct_items = summarise(
        normalised.filter("item != ''"), ["item"], item_ids=ids_expr
    )
    pieces = expensive_udf(
        split_batch, "array<struct<offset: long, length: long, fingerprint: long>>"
    )("item")
    derived_cols = (
        "size(pieces) - 1 AS error_budget",
        "monotonically_increasing_id() AS item_no",
    )
    return materialize(
        distinct_items.withColumn("pieces", pieces).selectExpr("*", *derived_cols)
    )


def normalise_text(text: str) -> str:
    return " ".join(text.lower().split())


class PieceIndex:
    """An Aho-Corasick index over the pieces of a bounded set of items."""

    def __init__(self, items: list[tuple[int | None, str]], matching: MatchConfig):
        self._ids = {}
        self._matching = matching
        self._checker = _MatchVerifier(matching)
        postings_by_piece = {}
        for item_id, text in items:
            if item := normalise_text(text):
                self._ids.setdefault(item, set()).add(item_id)
        for item in self._ids:
            for start, piece in matching.pieces(item):
                postings_by_piece.setdefault(piece, []).append(
                    (item, start + len(piece) - 1)
                )
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int | None, int, int]]:
        """Return the id, minimum edit distance and error budget of each item found in the text."""
        if not self._ids:
            return []
        text = normalise_text(text)
        starts_by_item = {}
        results = []
        for end_index, postings in self._automaton.iter(text):
            for item, offset in postings:
                starts_by_item.setdefault(item, set()).add(end_index - offset)
        for item, positions in starts_by_item.items():
            distance = self._checker.distance(item, text, sorted(positions))
            if distance <= (budget := self._matching.budget(item)):
                results += [(item_id, distance, budget) for item_id in self._ids[item]]
        return results


class _MatchVerifier:
    """Verifies an item at the candidate start positions implied by its piece hits."""

    def __init__(self, matching: MatchConfig):
        self._matching = matching
        self._crumbs = lru_cache(_ITEMS_REMEMBERED)(_crumbs)

    def distance(self, item: str, text: str, positions: list[int]) -> int:
        """Return the minimum edit distance near the sorted positions; over budget means no match."""
        min_distance = (budget := self._matching.budget(item)) + 1
        if len(item) < self._matching.min_chars:
            spans = (
                (pos, pos + len(item))
                for pos in positions
                if text.startswith(item, pos)
            )
            return (
                0
                if any(
                    all(_is_word_boundary(text, pos) for pos in span) for span in spans
                )
                else min_distance
            )
        for start, end in _merge_spans(
            (pos - budget, pos + len(item) + budget) for pos in positions
        ):
            passage = text[max(start, 0) : end]
            if item in passage:
                return 0
            if sum(map(passage.__contains__, self._crumbs(item, budget))) > budget:
                min_distance = min(
                    min_distance, min_substring_edit_distance(item, passage)
                )
        return min_distance


def _crumbs(item: str, budget: int) -> list[str]:
    """Split an item into 2k + 1 parts for a cheap pigeonhole prefilter: k edits leave k + 1 unchanged."""
    return [item[start:end] for start, end in _even_split_bounds(item, 2 * budget + 1)]


def _is_word_boundary(text: str, pos: int) -> bool:
    """Return whether there is a word boundary before `pos`. In unspaced scripts, any position counts."""
    return pos in (0, len(text)) or not all(
        unicodedata.category(char)[0] in "LMN"
        and not unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS)
        for char in text[pos - 1 : pos + 1]
    )


def _even_split_bounds(item: str, n_pieces: int) -> Iterator[tuple[int, int]]:
    return pairwise(len(item) * i // n_pieces for i in range(n_pieces + 1))


def _merge_spans(spans) -> list[list[int]]:
    """Merge overlapping or adjacent spans, which must be sorted and of equal length."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from a non-empty pattern to any substring of the text (Myers, 1999).

    Each column of the distance matrix is encoded as two bit vectors: its +1 and -1 vertical deltas.
    """
    char_masks = {}
    for pos, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        match_or_neg = char_masks.get(char, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        if distance < min_distance:
            min_distance = distance
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return min_distance
