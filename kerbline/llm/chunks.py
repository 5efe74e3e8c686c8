"""Chunked tokenization whose cost scales with the number of distinct words, not text length.

Texts are split into roughly word-sized chunks at boundaries that no token crosses. Each distinct
chunk is converted once, and the results are concatenated in the original order.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from kerbline.llm.arrays import array_from_offsets, flatten_to_bytes

# Split pattern of word-level BPE vocabularies: contractions, letters, digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that give the same result whether applied to a whole text or chunk by chunk.
_CHUNKWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_CACHE_MAX_BYTES = 64 * 2**20
_CACHE_ENTRY_BYTES = 140
_CHUNKS_PER_CALL = 2048


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a `tokenizers` JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def works_by_chunks(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is known to end a token at every `chunk_start_mask` boundary."""
    config = json.loads(tokenizer.to_str())
    components = filter(None, (config["normalizer"], config["pre_tokenizer"]))
    steps = [
        s
        for c in components
        for s in c.get("normalizers") or c.get("pretokenizers") or [c]
    ]
    return (
        all(
            any(supported.items() <= step.items() for supported in _CHUNKWISE_STEPS)
            for step in steps
        )
        and any(step["type"] == "Split" or step.get("use_regex") for step in steps)
        and has_literal_added_tokens(tokenizer)
        and not config["model"].get("dropout")
    )


def has_literal_added_tokens(tokenizer: Tokenizer) -> bool:
    """Return whether every added token matches only its exact string, regardless of context."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return not any(
        t.lstrip or t.rstrip or t.single_word or t.normalized for t in added_tokens
    )


def get_added_token_strings(tokenizer: Tokenizer) -> list[str]:
    """Return the strings of the tokenizer's added tokens, longest first."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return sorted((token.content for token in added_tokens), key=len, reverse=True)


def make_latin_pretokenizer(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], dict[str, str]]:
    """Build a function that maps each chunk that is a plain Latin word to its single pre-token.

    A tokenizer that passes `works_by_chunks` transforms such words letter by letter. A
    precomputed translation table therefore lets most chunks skip the normalizer and pre-tokenizer.
    """
    if not works_by_chunks(tokenizer):
        return lambda chunks: {}

    def pretokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            pretoken
            for pretoken, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    letters = "".join(filter(_LATIN_WORD.fullmatch, map(chr, range(256))))
    if len(pretokenize(f" {letters}")) != 1:
        return lambda chunks: {}
    translation_table = [
        pretokenize(chr(n))[0] if chr(n) in letters else chr(n) for n in range(256)
    ]
    translation_table[ord(" ")] = pretokenize(" a")[0].removesuffix("a")

    def pretokenize_latin_words(chunks: list[str]) -> dict[str, str]:
        words = list(filter(_LATIN_WORD.fullmatch, chunks))
        return dict(
            zip(words, "\n".join(words).translate(translation_table).split("\n"))
        )

    return pretokenize_latin_words


def chunk_start_mask(data: np.ndarray, protected_strings: list[str]) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a chunk, never splitting `protected_strings`.

    A chunk starts at an ASCII non-letter after a Latin letter, at a space or newline after a
    non-whitespace character, and at an ASCII letter after such a newline.
    """
    is_start = np.zeros(len(data), bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_newline = data == 0x0A
    is_letter_end = is_letter.copy()
    is_non_space = data > 0x20
    # All characters from À to ÿ are letters, except × and ÷.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    # The second-to-last byte of every non-ASCII whitespace character is one of these four.
    for byte in (0xC2, 0x9A, 0x80, 0x81):
        is_non_space[1:] &= data[:-1] != byte
    is_start[1:] = is_letter_end[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_start[1:] |= is_non_space[:-1] & ((data[1:] == 0x20) | is_newline[1:])
    is_start[2:] |= is_non_space[:-2] & is_newline[1:-1] & is_letter[2:]
    text = data.tobytes() if protected_strings else b""
    for string in map(str.encode, protected_strings):
        match_start = -1
        while (match_start := text.find(string, match_start + 1)) >= 0:
            is_start[match_start + 1 : match_start + len(string)] = False
    return is_start


class ChunkConverter:
    """Converts texts to bytes chunk by chunk, with a size-bounded cache for repeated chunks.

    If `cut` is false, each text is treated as a single chunk.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], list[bytes]],
        protected_strings=(),
        cut=True,
    ):
        self._convert = convert
        self._unbroken = list(protected_strings)
        self._cut = cut
        self._memo, self._memo_bytes = {}, 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated converted texts and the byte offsets that delimit each one."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cut:
            is_boundary[:-1] = chunk_start_mask(data, self._unbroken)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = array_from_offsets(
            data, chunk_offsets, pa.string()
        ).dictionary_encode()
        converted = pa.array(self._remembered(chunks.dictionary), pa.large_binary())
        result, result_offsets = flatten_to_bytes(converted.take(chunks.indices))
        return result, result_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _remembered(self, distinct_chunks: pa.Array) -> list[bytes]:
        if self._memo_bytes > _CACHE_MAX_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cache = self._memo
        chunks = distinct_chunks.to_numpy(zero_copy_only=False).tolist()
        uncached = [chunk for chunk in chunks if chunk not in cache]
        for start in range(0, len(uncached), _CHUNKS_PER_CALL):
            results = self._convert(batch := uncached[start : start + _CHUNKS_PER_CALL])
            cache.update(zip(batch, results))
            self._memo_bytes += sum(
                map(len, batch + results)
            ) + _CACHE_ENTRY_BYTES * len(batch)
        return list(map(cache.get, chunks))
