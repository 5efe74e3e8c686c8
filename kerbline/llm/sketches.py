"""Word-shingle sets and their MinHash signatures, computed locally within a task."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbline.llm.arrays import (
    distinct,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. Near duplicates have a Jaccard similarity of at least `percent`.

    Similarity is measured over shingles of `shingle_words` words. Signatures have `bands` times
    `rows` bins, and texts that match in all bins of a band become candidates. With the defaults,
    the false negative rate at exactly 80 percent is three in a million, or about twenty in a
    million for sets with only a few shingles, which may collide in a bin.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError("All settings must be positive, and percent at most 100")

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    def links(self, intersection_size, size, other_size):
        """Return whether sets with these sizes and this intersection meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A to Z and split on ASCII whitespace. Return the words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().cast(pa.binary()).filter(is_word)
    return words, sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]


def compute_shingle_sets(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, concatenated, with offsets.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than `n_words`
    words forms a single shingle; a text with no words has none.
    """
    words, offsets = split_lowercase_words(texts)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with zeros so that short texts still fill one shingle.
    pad_positions = np.repeat(offsets[1:], n_words - 1)
    shingles = padded = np.insert(hashes[words.indices.to_numpy()], pad_positions, 0)
    for shift in range(1, n_words):
        shingles = mix64(shingles[:-1]) + padded[shift:]
    shingles, word_counts = mix64(shingles), np.diff(offsets)
    starts = offsets[:-1] + (n_words - 1) * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - n_words + 1, word_counts > 0)
    shingle_sets = [distinct(shingles[start:end]) for start, end in zip(starts, ends)]
    return np.concatenate(shingle_sets), sizes_to_offsets(list(map(len, shingle_sets)))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute one byte per set and bin, using one-permutation hashing with optimal densification.

    The hash range is split into bins, and each bin keeps its minimum shingle hash. An empty bin
    probes other bins in an order determined only by its index, and copies the value of the first
    one that was originally non-empty (Shrivastava, 2017).
    """
    set_ids = offsets_to_segment_ids(offsets)
    bin_ids = ((shingles >> 32) * n_bins >> 32).view(np.int64)
    is_bin_min = run_start_mask(set_ids, bin_ids)
    min_hashes = np.zeros((len(offsets) - 1, n_bins), np.uint64)
    is_filled = np.zeros(min_hashes.shape, bool)
    min_hashes[set_ids[is_bin_min], bin_ids[is_bin_min]] = shingles[is_bin_min]
    is_filled[set_ids[is_bin_min], bin_ids[is_bin_min]] = True

    all_bins = np.arange(n_bins, dtype=np.uint64)
    set_ids, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    attempts = count(1)
    while len(set_ids):
        probed_bins = (mix64(all_bins + next(attempts) * n_bins) % n_bins).view(
            np.int64
        )[empty_bins]
        is_hit = is_filled[set_ids, probed_bins]
        min_hashes[set_ids[is_hit], empty_bins[is_hit]] = min_hashes[
            set_ids[is_hit], probed_bins[is_hit]
        ]
        set_ids = set_ids[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return mix64(min_hashes + all_bins).astype(np.uint8)


def parity_width(n_shingles):
    """Return the sketch width in 64-bit words: a power of two giving at least 2 bits a shingle."""
    return np.int64(1) << np.frexp(np.maximum(n_shingles - 1, 0) // 32)[1]


def compute_parity_sketches(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated parity sketches of the sets and their offsets in 64-bit words.

    Each shingle flips one bit, so the Hamming distance between two sketches of equal width is a
    lower bound on the size of their sets' symmetric difference. XORing the two halves of a sketch
    gives the sketch of half the width.
    """
    widths = parity_width(np.diff(offsets))
    set_ids = offsets_to_segment_ids(offsets)
    sketch_offsets = sizes_to_offsets(widths)
    sketches = np.zeros(sketch_offsets[-1], np.uint64)
    word_indices = sketch_offsets[set_ids] + (
        (shingles >> 6).view(np.int64) & widths[set_ids] - 1
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches, sketch_offsets


def intersection_sizes(
    query_set: np.ndarray, candidate_sets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the shingles that a sorted set shares with each of the concatenated non-empty sets."""
    is_shared = (
        query_set.take(np.searchsorted(query_set, candidate_sets), mode="clip")
        == candidate_sets
    )
    return np.add.reduceat(is_shared, offsets[:-1], dtype=np.int64)
