"""Test token counting and packing against the tokenizers library run on unchunked texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from kerbline.llm.chunks import (
    ChunkConverter,
    get_added_token_strings,
    load_tokenizer,
    make_latin_pretokenizer,
    works_by_chunks,
)
from kerbline.llm.packing import pack_documents
from kerbline.llm.token_counts import count_tokens
from tests.llm.corpora import (
    TOKENIZERS,
    sorted_tuples,
    make_documents_df,
    edge_case_rows,
    random_text,
)

LOADED_TOKENIZERS = {name: load_tokenizer(path) for name, path in TOKENIZERS.items()}
FRAGMENTS = [*"as'1.!é\u0301ßΣ \n\t\r\x1c\x85   \u3000À×÷ÿ"]
FRAGMENTS += ["'ll", "<|endoftext|>", "<|"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    tokenizer = LOADED_TOKENIZERS[name]

    def encode(chunks):
        return [
            np.array(encode_token_ids(tokenizer, chunk), np.int32).tobytes()
            for chunk in chunks
        ]

    data, offsets = ChunkConverter(encode, get_added_token_strings(tokenizer))(
        pa.array(texts)
    )
    actual = [
        data[start:end].view(np.int32).tolist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_latin_pretokenizer_matches_tokenizer(name):
    rng = random.Random(0)
    tokenizer = LOADED_TOKENIZERS[name]
    chunks = [
        rng.choice(["", " "]) + rng.randbytes(3).decode("latin-1")
        for _ in range(30_000)
    ]
    words = make_latin_pretokenizer(tokenizer)(chunks)
    assert len(words) > 2000
    for chunk, word in words.items():
        assert [
            token.id for token in tokenizer.model.tokenize(word)
        ] == encode_token_ids(tokenizer, chunk)


@pytest.mark.parametrize(
    "name, most_common", [("byte", 2**19), ("byte", 0), ("word", 200)]
)
def test_token_counts_match_tokenizers_library(spark, name, most_common):
    rows = edge_case_rows()
    counts_df = count_tokens(
        make_documents_df(spark, rows), TOKENIZERS[name], most_common
    )
    expected = [
        (i, len((t or "").encode()), len(encode_token_ids(LOADED_TOKENIZERS[name], t)))
        for i, t in rows
    ]
    assert sorted_tuples(counts_df.collect()) == sorted_tuples(expected)


def test_chunking_is_disabled_when_tokens_can_span_words(spark, tmp_path):
    tokenizer = load_tokenizer(TOKENIZERS["byte"])
    line_splitter = pre_tokenizers.Split(Regex("\n"), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([line_splitter, byte_level])
    tokenizer.save(path := str(tmp_path / "lines.json"))
    assert all(
        map(works_by_chunks, LOADED_TOKENIZERS.values())
    ) and not works_by_chunks(tokenizer)
    rows = edge_case_rows()[:8]
    counts_df = count_tokens(make_documents_df(spark, rows), path).select(
        "doc_id", "n_tokens"
    )
    assert sorted_tuples(counts_df.collect()) == sorted_tuples(
        (i, len(encode_token_ids(tokenizer, text))) for i, text in rows
    )


@pytest.mark.parametrize("name, max_length", [("word", 4096), ("byte", 16)])
def test_packing_splits_documents_into_power_of_two_lengths(spark, name, max_length):
    rows = edge_case_rows()
    pieces = pack_documents(
        make_documents_df(spark, rows), TOKENIZERS[name], 2, max_length
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*encode_token_ids(LOADED_TOKENIZERS[name], text), 2]
        start = 0
        while start < len(ids):
            length = min(1 << (len(ids) - start).bit_length() - 1, max_length)
            piece = np.array(ids[start : start + length], "<u4").tobytes()
            expected.append((doc_id, start, length, len(ids), piece))
            start += length
    assert Counter(tuple(piece)[:5] for piece in pieces) == Counter(expected)
    sorted_pieces = sorted(pieces, key=lambda piece: piece.sequence_id)
    assert [piece.sequence_id for piece in sorted_pieces] == list(range(len(pieces)))
    assert [p.length for p in sorted_pieces] == sorted(
        (p.length for p in pieces), reverse=True
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is deliberately corrupted: 0xFF is not valid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert count_tokens(docs_df, TOKENIZERS["byte"]).first().n_tokens == len(
        encode_token_ids(LOADED_TOKENIZERS["byte"], "a\ufffdb")
    )


def test_empty_input(spark):
    assert (
        count_tokens(make_documents_df(spark, []), TOKENIZERS["byte"]).collect() == []
    )
    assert (
        pack_documents(make_documents_df(spark, []), TOKENIZERS["word"], 2).collect()
        == []
    )


def test_packing_rejects_non_power_of_two_max_length(spark):
    docs_df = make_documents_df(spark, [(1, random_text(random.Random(0), 5))])
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(docs_df, TOKENIZERS["word"], 2, max_length=1000)
