"""Bounded-memory Bloom filter for finding candidate matches of many short strings in a text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import mix64, sizes_to_offsets
from kerbline.operators.frames import summarise

# Only a prefix of this length is fingerprinted, which limits the number of window widths to scan.
_FINGERPRINT_CHARS = 16
_HASH_BASE = 0x9E3779B97F4A7C15
_MOST_WORDS, _PIECES_PER_WORD = 2**22, 2
# Bit offsets into a fingerprint: the high bits select a 64-bit word of the filter, and each 6-bit
# field selects a bit to set in that word.
_BIT_FIELDS, _WORD_FIELD = (0, 6, 12, 18), 32
_CHARS_PER_BATCH = 2**16


def piece_fingerprint(piece: str) -> int:
    """Return the signed 64-bit hash used as the lookup key for a piece."""
    hash_value = 0
    for char in piece[:_FINGERPRINT_CHARS]:
        hash_value = (hash_value * _HASH_BASE + ord(char) + 1) % 2**64
    return int(mix64(np.array([hash_value], np.uint64)).view(np.int64)[0])


@dataclass(frozen=True)
class PieceFilter:
    """Bloom filter of piece fingerprints, with the window `widths` (in characters) to scan."""

    words: np.ndarray
    widths: frozenset[int]

    def hits(self, texts: list[str]) -> pa.Array:
        """Return the offset (`at`) and `fingerprint` of every candidate window in each text."""
        matches_per_text = [self._windows(text) for text in texts]
        columns = np.concatenate(
            [np.zeros((2, 0), np.int64), *matches_per_text], axis=1
        )
        hits = pa.StructArray.from_arrays(list(columns), ["at", "fingerprint"])
        return pa.ListArray.from_arrays(
            sizes_to_offsets([matches.shape[1] for matches in matches_per_text]), hits
        )

    def _windows(self, text: str) -> np.ndarray:
        matches = [np.zeros((2, 0), np.int64)]
        max_width = max(self.widths, default=0)
        for start in range(0, len(text), _CHARS_PER_BATCH):
            encoded = text[start : start + _CHARS_PER_BATCH + max_width].encode(
                "utf-32-le"
            )
            chars = np.frombuffer(encoded, "<u4").astype(np.uint64) + 1
            hashes = np.zeros(len(chars) + 1, np.uint64)
            for width in range(1, max_width + 1):
                hashes = hashes[:-1] * _HASH_BASE + chars[width - 1 :]
                if width in self.widths:
                    offsets = np.flatnonzero(
                        self._passes(fingerprints := mix64(hashes[:_CHARS_PER_BATCH]))
                    )
                    matches.append(
                        np.stack(
                            [start + offsets, fingerprints[offsets].view(np.int64)]
                        )
                    )
        return np.concatenate(matches, axis=1)

    def _passes(self, fingerprints: np.ndarray) -> np.ndarray:
        words = self.words[(fingerprints >> _WORD_FIELD) % len(self.words)]
        return (
            np.bitwise_and.reduce(
                [words >> (fingerprints >> shift & 63) for shift in _BIT_FIELDS]
            )
            & 1
        )


def build_piece_filter(pieces: DataFrame) -> PieceFilter:
    """Build a Bloom filter from `pieces` (`length`, `fingerprint`).

    The filter size is capped, so the false positive rate rises for very large inputs.
    """
    widths = f"collect_set(least(length, {_FINGERPRINT_CHARS}))"
    n_pieces, widths = summarise(pieces, [], n="count(*)", widths=widths).first()
    words = np.zeros(min(n_pieces // _PIECES_PER_WORD + 1, _MOST_WORDS), np.int64)
    word_expr = f"shiftrightunsigned(fingerprint, {_WORD_FIELD}) % {len(words)} AS word"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BIT_FIELDS
    )
    indexed = pieces.selectExpr("fingerprint", word_expr)
    word_masks = summarise(
        indexed, ["word"], bits=f"bit_or({' | '.join(bit_exprs)})"
    ).toArrow()
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return PieceFilter(words.view(np.uint64), frozenset(widths))
