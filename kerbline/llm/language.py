"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary: plain sample text that the compressor can
back-reference. A text is assigned the language whose dictionary gives the smallest compressed size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, sort_array

from kerbline.llm.frames import TEXT, expensive_udf, discard, materialize
from kerbline.operators.frames import repartition_small_input, summarise
from kerbline.operators.ordered import scan, split_hint, total

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 6
# Keep frames short, or back-references within the text itself would outweigh the dictionary.
_FRAME_BYTES = 2048
# Size of the magic number, frame header and block header, which is the same for every language.
_FRAME_OVERHEAD = 9
# Zstandard stores a frame raw if it compresses poorly, which hides the dictionary's effect on short
# texts. This trailing padding costs a few bytes and makes every frame worth compressing.
_PADDING = b" " * 64
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_SIZE_TYPE = pa.struct({"bytes": pa.int64(), "rank": pa.int64(), "lang": pa.string()})
_SIZES_TYPE = "array<struct<bytes: long, rank: long, lang: string>>"


@dataclass(frozen=True)
class LanguageDictionaries:
    """Sample `excerpts` for `count` languages, keyed by `lang` and `rank` (1 is the most frequent).

    Dictionaries are broadcast `block_size` at a time, and each block takes one pass over the texts.
    """

    rows: DataFrame
    count: int
    block_size: int = 256

    def blocks(self) -> Iterator[list[tuple[int, str, bytes]]]:
        """Yield the dictionaries in blocks of (rank, language, content) tuples."""
        for start_rank in range(1, self.count + 1, self.block_size):
            block = self.rows.filter(
                f"rank >= {start_rank} AND rank < {start_rank + self.block_size}"
            )
            rows = sorted(block.select("rank", "lang", "excerpts").collect())
            yield [
                (rank, lang, b"".join(map(_normalise_letters, excerpts)))
                for rank, lang, excerpts in rows
            ]


def fit_dictionaries(
    docs: DataFrame, max_excerpts: int = 256, excerpt_chars: int = 1024
) -> LanguageDictionaries:
    """Build a dictionary for each `lang` from the documents' `text`, for any number of languages.

    The sample per language is bounded: at most `max_excerpts` distinct texts contribute
    `excerpt_chars` characters each. Texts and offsets are chosen by a hash of the text, so row order
    and duplicates do not affect them. Rows with no language or no letters are ignored.
    """
    labelled = docs.selectExpr(
        "string(lang) AS lang", f"{TEXT} AS text", "xxhash64(text) AS draw"
    )
    labelled = labelled.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'")
    start_expr = f"1 + pmod(shiftright(draw, 24), greatest(length(text) - {excerpt_chars} + 1, 1))"
    candidates = labelled.selectExpr(
        "lang",
        "draw",
        f"pmod(draw, {max_excerpts}) AS slot",
        f"substr(text, int({start_expr}), {excerpt_chars}) AS excerpt",
    )
    sample = summarise(
        candidates, ["lang", "slot"], excerpt="min_by(excerpt, draw)", n="count(*)"
    )
    sorted_excerpts_expr = "sort_array(collect_list(struct(slot, excerpt))).excerpt"
    languages = materialize(
        summarise(sample, ["lang"], excerpts=sorted_excerpts_expr, n="sum(n)")
    )
    doc_counts = languages.rows.drop("excerpts")
    ranks = scan(doc_counts, [], ["-n", "lang"], split_hint(languages), rank=total())
    return LanguageDictionaries(
        ranks.join(languages.rows, ["lang", "n"]), languages.count
    )


def identify_languages(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and `rejected` for each row, based only on its `text`.

    `score` is the margin: the fraction of bytes the best dictionary saves over the second best (or
    over no dictionary, if there is only one language). Below `min_margin` the text is `rejected`
    and `lang_pred` is only a best guess; ties go to the more frequent language. A text that is null
    or has no letters is rejected as `und` with score 0, as is every text if no language is known.

    Long texts are compressed in full, frame by frame. Duplicate rows and rows with a null id each
    get their own result. Other columns are ignored, and empty input returns no rows.
    """
    predictions = _predict_languages(
        docs.select("doc_id", "text"), dictionaries, min_margin
    )
    return predictions.selectExpr(
        "bigint(row.doc_id) AS doc_id", "lang_pred", "score", "rejected"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns.

    If there are no dictionaries to score against, log a warning and return all rows.
    """
    if not dictionaries.count:
        log.warning("No document has a language to learn from, so none is dropped")
        return docs
    return (
        _predict_languages(docs, dictionaries, min_margin)
        .filter("NOT rejected")
        .select("row.*")
    )


def _predict_languages(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float
) -> DataFrame:
    """Return each `row` with its prediction, carrying only its two smallest sizes between blocks."""
    rows = repartition_small_input(docs).selectExpr(
        "struct(*) AS row", f"CAST(array() AS {_SIZES_TYPE}) AS sizes"
    )
    checkpoints = []
    for block_index, block in enumerate(dictionaries.blocks()):
        if block_index:
            checkpoints.append(materialize(rows))
            rows = checkpoints[-1].rows
            discard(*checkpoints[-2:-1])
        sizes = concat(
            "sizes", _smallest_compressed_sizes(docs, block, dictionaries.count == 1)
        )
        rows = rows.select("row", F.slice(sort_array(sizes), 1, 2).alias("sizes"))
    score_expr = "greatest(1 - get(sizes, 0).bytes / get(sizes, 1).bytes, 0)"
    return rows.selectExpr(
        "row",
        f"nvl(get(sizes, 0).lang, '{UNDETERMINED}') AS lang_pred",
        f"{score_expr} AS score",
        f"size(sizes) = 0 OR {score_expr} < {float(min_margin)}D AS rejected",
    )


def _smallest_compressed_sizes(
    docs: DataFrame, block: list[tuple[int, str, bytes]], is_single_language: bool
) -> Column:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)

    def compute_sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            (_make_compressor(content), *label)
            for *label, content in broadcast_block.value
        ]

        def two_smallest_sizes(text: str) -> list[tuple[int, int, str | None]]:
            if not any(map(str.isalpha, text)):
                return []
            frames = _split_frames(text)
            sizes = sorted(
                (_compressed_size(frames, compressor), *label)
                for compressor, *label in compressors
            )[:2]
            if is_single_language:
                sizes.append(
                    (
                        max(
                            _compressed_size(frames, _make_compressor(b"")), sizes[0][0]
                        ),
                        2,
                        None,
                    )
                )
            return sizes

        for texts in batches:
            yield pa.array(
                [two_smallest_sizes(text.as_py()) for text in texts],
                pa.list_(_SIZE_TYPE),
            )

    return expensive_udf(compute_sizes, _SIZES_TYPE)(
        expr("make_valid_utf8(coalesce(row.text, ''))")
    )


def _normalise_letters(text: str) -> bytes:
    """Lowercase and single-space the words, dropping uninformative ASCII digits and punctuation."""
    return b" %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _split_frames(text: str) -> list[bytes]:
    normalised = _normalise_letters(text)
    frames = [
        normalised[start : start + _FRAME_BYTES]
        for start in range(0, len(normalised), _FRAME_BYTES)
    ]
    frames[-1] += _PADDING
    return frames


def _compressed_size(frames: list[bytes], compressor: zstandard.ZstdCompressor) -> int:
    return sum(map(len, map(compressor.compress, frames))) - _FRAME_OVERHEAD * len(
        frames
    )
