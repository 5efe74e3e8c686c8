"""Weighted de Bruijn graph of a corpus, used to count all frequent phrases.

Each edge is a maximum-length n-gram, weighted by its frequency, from its prefix node to its suffix
node. Shorter n-grams are counted directly only at the end of a piece (a delimited text segment):
a shorter phrase's frequency is its outgoing flow plus the number of pieces that end with it.

Most edges fall below the minimum count and are pruned, as if their pieces had ended at the source
node. Pruning repeats on any prefix that is also below the minimum. The result is a small graph
that preserves the exact flow of every frequent phrase.

Edges are partitioned by their first word, so each task can aggregate and prune them locally. To
limit skew, edges that start with a hot phrase (detected by sampling) add one more word to their
partition key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql
from kerbline.llm.arrays import (
    array_from_offsets,
    find,
    flatten_to_bytes,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    sort_order,
    slice_text_batches,
)
from kerbline.llm.frames import TEXT, apply_per_target, discard, materialize
from kerbline.operators.frames import repartition_small_input, summarise, union
from kerbline.scratch import StagedTable
from kerbline.session import shuffle_partitions

UNDETERMINED = "und"
PIECE_DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{PIECE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(PIECE_DELIMITERS),
)
_SPACE, _PIECE_END = b" \n"
# An n-gram is serialized as its language and words, each followed by a space. A packet stores the
# n-gram bytes plus this metadata record per n-gram; `n_hot` is its number of hot prefixes.
_NUMBERS_DTYPE = np.dtype(
    [("size", "<i4"), ("weight", "<i4"), ("n_words", "u1"), ("n_hot", "u1")]
)
_PACKET_SCHEMA = "target long, grams binary, numbers binary"
_WORDS_AT_ONCE = 2**19
_BYTES_PER_WORD, _MOST_TARGETS_PER_TASK = 6, 128
# A phrase is hot if it would fill a quarter of a target partition. The sample is sized so that
# such a phrase appears in it about `_HOT_IN_SAMPLE` times.
_HOT_IN_SAMPLE, _MOST_HOT_PHRASES = 100, 2**21


@dataclass(frozen=True)
class PhraseGraph:
    """Graph of n-grams of `order` words, with edges of weight below `min_count` pruned.

    `paths` (`lang`, `words`, `weight`) holds the maximal unary paths: any occurrence of a phrase on
    such a path is an occurrence of the whole path. `ends` (`lang`, `phrase`, `n_words`, `weight`)
    holds the residual flow that terminates at a shorter phrase, because a piece ends there or an
    edge was pruned.
    """

    order: int
    min_count: int
    paths: DataFrame
    ends: DataFrame

    def counts(self) -> DataFrame:
        """Return `lang`, `phrase`, `n_words` and frequency `f` for phrases with `f >= min_count`.

        The empty phrase holds the total word count of its language. `is_inner` flags the interior
        nodes of paths, which inherit the path's weight and are excluded from the aggregation.
        """
        order = self.order
        path_steps = self.paths.selectExpr(
            "*", f"explode(sequence(1, size(words) - {order} + 1)) step"
        )
        edges = path_steps.selectExpr(
            "lang",
            f"array_join(slice(words, step, {order}), ' ') AS phrase",
            f"{order} AS n_words",
            "weight AS f",
            "step > 1 AS goes_on",
        )
        inner_nodes = edges.filter("goes_on").selectExpr(
            "lang",
            f"{first_words(order - 1)} phrase",
            f"{order - 1} n_words",
            "f",
            "true is_inner",
        )
        outflows = edges.selectExpr("lang", "phrase", "n_words - 1 - int(goes_on)", "f")
        flows = self.ends.select("lang", "phrase", "n_words", "weight").union(outflows)
        prefix_flows = flows.selectExpr(
            "*", "explode(sequence(0, n_words)) AS k"
        ).selectExpr("lang", f"{first_words('k')} AS phrase", "k AS n_words", "weight")
        prefix_counts = summarise(
            prefix_flows, ["lang", "phrase", "n_words"], f="sum(weight)"
        )
        frequent = prefix_counts.filter(f"f >= {self.min_count} OR n_words = 0")
        return union([edges.drop("goes_on"), frequent, inner_nodes]).fillna(
            False, "is_inner"
        )


def first_words(n: Sql | int) -> Sql:
    """Return a SQL expression for the first `n` words of the `phrase` column."""
    return f"substring_index(phrase, ' ', {n})"


def last_words(n: Sql | int) -> Sql:
    """Return a SQL expression for the last `n` words of the `phrase` column."""
    return f"substring_index(phrase, ' ', -({n}))"


def build_phrase_graph(
    docs: DataFrame, order: int, min_count: int, words_per_target: int = 2**18
) -> PhraseGraph:
    """Build the phrase graph for each `lang` (`und` if null) from the documents' full `text`.

    Text is lowercased (ASCII only), split into pieces on `PIECE_DELIMITERS`, then split into words
    on spaces and tabs. Each task aggregates the edges of about `words_per_target` words at a time;
    this setting does not affect the counts.
    """
    if not 2 <= order < 256 or min(min_count, words_per_target) < 1:
        raise ValueError("order must be from 2 to 255, and the counts positive")
    texts = repartition_small_input(docs.select("lang", "text")).selectExpr(
        f"concat(url_encode(nvl(string(lang), '{UNDETERMINED}')), ' ') AS lang",
        rf"concat({TEXT}, '\n') AS text",
    )
    n_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_targets = ceil(n_bytes / _BYTES_PER_WORD / words_per_target)
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    hot_keys = (
        _find_hot_phrases(texts, order, words_per_target)
        if n_targets > 1
        else np.zeros(0, np.uint64)
    )
    hot_keys_bc, n_targets = docs.sparkSession.sparkContext.broadcast(hot_keys), max(
        n_targets, n_cores
    )

    def emit_packets(batches):
        for batch in slice_text_batches(batches):
            words = _EncodedWords(batch)
            for grams in words.grams(order):
                yield words.packets(grams, hot_keys_bc.value, n_targets)

    def prune_target(packets: pa.Table):
        return _prune_edges(packets, order, min_count)

    n_partitions = shuffle_partitions(docs.sparkSession)
    n_tasks = max(
        ceil(n_targets / _MOST_TARGETS_PER_TASK), min(n_targets, n_partitions)
    )
    schema = "gram string, n_words int, weight long"
    pruned = apply_per_target(
        texts.mapInArrow(emit_packets, _PACKET_SCHEMA), n_tasks, prune_target, schema
    ).selectExpr(
        "url_decode(substring_index(gram, ' ', 1)) AS lang",
        "trim(substr(gram, instr(gram, ' '))) AS phrase",
        "n_words",
        "weight",
    )
    # The pruned graph is much smaller than the shuffle input, so rebalance it into fewer files.
    graph = materialize(pruned.hint("rebalance")).rows
    ends = graph.filter(f"n_words < {order}")
    paths = _compact_unary_paths(graph.filter(f"n_words = {order}"), ends, order)
    return PhraseGraph(order, min_count, paths.rows, ends)


def _find_hot_phrases(
    texts: DataFrame, order: int, words_per_target: int
) -> np.ndarray:
    """Return the sorted hashes of edge prefixes frequent enough to cause partition skew."""

    def count_prefixes(batches):
        for batch in slice_text_batches(batches):
            words = _EncodedWords(batch)
            for lang, *columns in words.grams(order - 1):
                keys = words.hashes[lang]
                for column in columns:
                    keys = words.extended(keys, column)
                    unique_keys, counts = np.unique(
                        keys[column > 0], return_counts=True
                    )
                    yield pa.record_batch(
                        {"key": unique_keys.view(np.int64), "n": counts}
                    )

    fraction = min(4 * _HOT_IN_SAMPLE / words_per_target, 1.0)
    sample_counts = texts.sample(fraction, seed=0).mapInArrow(
        count_prefixes, "key long, n long"
    )
    hot_phrases = summarise(sample_counts, ["key"], n="sum(n)").filter(
        f"n >= {fraction * words_per_target / 4}"
    )
    hot_phrases = materialize(hot_phrases)
    top_phrases = hot_phrases.rows.orderBy("n", ascending=False).limit(
        min(hot_phrases.count, _MOST_HOT_PHRASES)
    )
    keys = top_phrases.toArrow()["key"].to_numpy()
    discard(hot_phrases)
    return np.sort(keys.view(np.uint64))


def _extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges from `data` as strings. The ranges must be in ascending order."""
    offsets = np.append(np.stack([starts, ends], axis=1).ravel(), len(data))
    return array_from_offsets(data, offsets, pa.string()).take(
        np.arange(0, 2 * len(starts), 2)
    )


class _EncodedWords:
    """Dictionary-encoded words of a batch of texts. Ids index `spellings`; 0 is padding."""

    def __init__(self, rows: pa.RecordBatch):
        data, offsets = flatten_to_bytes(rows["text"])
        data = np.frombuffer(bytearray(data).translate(_NORMALISATION_TABLE), np.uint8)
        boundaries = np.flatnonzero(
            np.diff((data != _SPACE) & (data != _PIECE_END), prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        self._pieces = np.searchsorted(np.flatnonzero(data == _PIECE_END), starts)
        data[ends] = _SPACE
        langs = rows["lang"].cast(pa.string()).dictionary_encode()
        words = _extract_spans(data, starts, ends + 1).dictionary_encode()
        words_per_text = np.diff(np.searchsorted(starts, offsets))
        self._langs = np.repeat(langs.indices.to_numpy() + 1, words_per_text)
        self._words = words.indices.to_numpy() + (1 + len(langs.dictionary))
        self.spellings = pa.concat_arrays(
            [pa.array([""]), langs.dictionary, words.dictionary]
        )
        vocab_bytes = self.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )

    def grams(self, order: int) -> Iterator[list[np.ndarray]]:
        """Yield batches of the n-grams starting at each word, as columns.

        The columns are the language id and `order` word ids, zero-padded past the end of the piece.
        """
        for start in range(0, len(self._words), _WORDS_AT_ONCE):
            langs = self._langs[start : start + _WORDS_AT_ONCE]
            size = len(langs)
            word_ids, piece_ids = (
                np.pad(column[start : start + size + order], (0, order))
                for column in (self._words, self._pieces)
            )
            windows = (slice(shift, shift + size) for shift in range(order))
            yield [
                langs,
                *(
                    word_ids[window] * (piece_ids[window] == piece_ids[:size])
                    for window in windows
                ),
            ]

    def extended(self, keys: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Extend each phrase hash in `keys` by one word."""
        return mix64(keys * 0x9E3779B97F4A7C15 + self.hashes[word_ids])

    def packets(
        self, grams: list[np.ndarray], hot_keys: np.ndarray, n_targets: int
    ) -> pa.RecordBatch:
        """Count distinct n-grams and partition them into packets by shortest non-hot prefix."""
        keys = self.extended(self.hashes[grams[0]], grams[1])
        n_hot = np.zeros(len(keys), np.uint8)
        pending = np.arange(len(keys))
        for last_word, next_word in zip(grams[1:], grams[2:]):
            pending = pending[
                (find(hot_keys, keys[pending]) < len(hot_keys))
                & (last_word[pending] > 0)
            ]
            keys[pending] = self.extended(keys[pending], next_word[pending])
            n_hot[pending] += 1
        targets = ((keys >> 32) * n_targets >> 32).view(np.int64)

        sort_idx = sort_order([targets, *grams])
        run_starts = np.flatnonzero(
            run_start_mask(*(column[sort_idx] for column in grams))
        )
        distinct_idx = sort_idx[run_starts]
        distinct_grams = np.stack(grams, axis=1)[distinct_idx]
        data, offsets = flatten_to_bytes(self.spellings.take(distinct_grams.ravel()))
        offsets = offsets[:: len(grams)]
        targets = targets[distinct_idx]
        metadata = np.empty(len(distinct_idx), _NUMBERS_DTYPE)
        metadata["size"], metadata["weight"] = np.diff(offsets), np.diff(
            run_starts, append=len(sort_idx)
        )
        metadata["n_words"] = sum(column > 0 for column in distinct_grams.T[1:])
        metadata["n_hot"] = n_hot[distinct_idx]
        splits = np.append(np.flatnonzero(run_start_mask(targets)), len(targets))
        return pa.record_batch(
            {
                "target": targets[splits[:-1]],
                "grams": array_from_offsets(data, offsets[splits], pa.binary()),
                "numbers": array_from_offsets(
                    metadata.view(np.uint8), splits * metadata.itemsize, pa.binary()
                ),
            }
        )


def _prune_edges(
    packets: pa.Table, order: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield a target partition's frequent edges, then residual flows by decreasing phrase length.

    Each phrase propagates its `flow` to its prefix (the phrase minus its last word). If the phrase
    is pruned, that flow is added to the prefix's `residual`, as if a piece had ended there. Hot
    phrases are never pruned, because their flow is spread across several partitions.
    """

    def concat_bytes(column: str) -> np.ndarray:
        return np.concatenate(
            [flatten_to_bytes(chunk)[0] for chunk in packets[column].chunks]
        )

    metadata = concat_bytes("numbers").view(_NUMBERS_DTYPE)
    input_grams = array_from_offsets(
        concat_bytes("grams"), sizes_to_offsets(metadata["size"]), pa.string()
    )
    grams, (flow, residual, n_hot) = input_grams[:0], np.zeros((3, 0), np.int64)
    for n_words in range(order, -1, -1):
        input_idx = np.flatnonzero(metadata["n_words"] == n_words)
        encoded = pa.concat_arrays(
            [grams, input_grams.take(input_idx)]
        ).dictionary_encode()
        grams = encoded.dictionary
        gram_ids = encoded.indices.to_numpy().astype(np.int64)
        aggregates = np.zeros((3, len(grams)), np.int64)
        np.add.at(
            aggregates[0],
            gram_ids,
            np.concatenate([flow, metadata["weight"][input_idx]]),
        )
        np.add.at(
            aggregates[1],
            gram_ids,
            np.concatenate([residual, metadata["weight"][input_idx]]),
        )
        aggregates[2][gram_ids] = np.concatenate([n_hot, metadata["n_hot"][input_idx]])
        flow, residual, n_hot = aggregates

        keep_mask = (flow >= min_count) | (n_hot >= n_words)
        output_idx = np.flatnonzero(keep_mask & (residual > 0))
        lengths = np.full(len(output_idx), n_words, np.int32)
        yield pa.record_batch(
            {
                "gram": grams.take(output_idx),
                "n_words": lengths,
                "weight": residual[output_idx],
            }
        )
        if n_words:
            data, offsets = flatten_to_bytes(grams)
            prefix_ends = np.flatnonzero(data == _SPACE)[n_words - 1 :: n_words + 1]
            grams = _extract_spans(data, offsets[:-1], prefix_ends + 1)
            residual = np.where(keep_mask, 0, flow)


def _compact_unary_paths(edges: DataFrame, ends: DataFrame, order: int) -> StagedTable:
    """Merge edges into paths at nodes where all flow enters by one edge and exits by one edge.

    These nodes cannot form a cycle, because its flow would never terminate. The head of each
    edge's path is found by pointer jumping. A path lies within a single piece of text, so its
    length is bounded by the document length.
    """
    edge_struct = "struct(weight, phrase)"
    incident_flows = [
        edges.selectExpr(
            "lang", f"{first_words(order - 1)} AS node", f"{edge_struct} AS leaving"
        ),
        edges.selectExpr(
            "lang", f"{last_words(order - 1)} AS node", f"{edge_struct} AS coming"
        ),
        ends.filter(f"n_words = {order - 1}").selectExpr(
            "lang", "phrase node", "weight stopping"
        ),
    ]
    nodes = summarise(
        union(incident_flows),
        ["lang", "node"],
        flow="sum(nvl(leaving.weight, stopping))",
        coming="max(coming)",
        leaving="max(leaving)",
    )
    unary_links = nodes.filter(
        "coming.weight = flow AND leaving.weight = flow"
    ).selectExpr("lang", "leaving.phrase", "coming.phrase AS head", "1 AS step")
    pointers = materialize(unary_links, moved="count(*)")
    while pointers.measures["moved"]:
        ancestors = pointers.rows.selectExpr(
            "lang", "phrase AS head", "struct(head, step) AS far"
        )
        jumped = pointers.rows.join(ancestors, ["lang", "head"], "left").selectExpr(
            "lang",
            "phrase",
            "nvl(far.head, head) AS head",
            "step + nvl(far.step, 0) AS step",
            # If the distance did not double, the pointer has reached the head of its path.
            "far.step = step AS doubled",
        )
        previous = pointers
        pointers = materialize(jumped, moved="count_if(doubled)")
        discard(previous)

    next_word_expr = f"struct(step, {last_words(1)} AS word) AS next"
    path_parts = [
        edges.select("lang", "phrase", "weight"),
        pointers.rows.selectExpr("lang", "phrase", "true AS follows"),
        pointers.rows.selectExpr("lang", "head AS phrase", next_word_expr),
    ]
    grouped = summarise(
        union(path_parts),
        ["lang", "phrase"],
        weight="max(weight)",
        is_head="count(follows) = 0",
        tail="sort_array(collect_list(next)).word",
    )
    words_expr = "split(phrase, ' ') || tail AS words"
    paths = materialize(
        grouped.filter("is_head").selectExpr("lang", words_expr, "weight")
    )
    discard(pointers)
    return paths
