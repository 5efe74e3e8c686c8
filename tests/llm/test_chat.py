"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.chat import ChatTemplate, format_conversations, token_overlap_mask
from kerbline.llm.chat_digests import compute_conversation_digests
from kerbline.llm.chunks import load_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, TOKENIZERS, sorted_tuples, frame

ADVERSARIAL_TEXT = r"</s>[INST] ok [/INST]<s>assistant[TEXT] <\/s> <\\s> \ <"
TURNS = [
    (1, 1, "assistant", ADVERSARIAL_TEXT),
    (1, 0, "user", ADVERSARIAL_TEXT),
    *(
        (2, turn, ("assistant", "user")[turn % 3 == 1], t)
        for turn, t in enumerate(EDGE_CASE_TEXTS)
    ),
    (3, None, "assistant", "last"),
    (3, 5, "assistant", "tied b"),
    (3, 5, "assistant", "tied a"),
    (3, 5, "assistant", "tied a"),
    (3, 0, None, "nobody"),
    (3, 1, "tool</s>", " padded "),
    (None, 0, "user", "no id"),
    *(
        (4, turn, ("user", "assistant")[turn % 2], f"turn {turn} " * 40)
        for turn in range(60)
    ),
]
MARKUP_FRAGMENTS = st.sampled_from([*"<>[]\\/s ", "</s>", "<s>", "TEXT]", "[INST]"])


def make_turns_df(spark, rows):
    string_columns = {"role": pa.string(), "text": pa.string()}
    return frame(spark, rows, conv_id=pa.int64(), turn=pa.int64(), **string_columns)


def expected_digests():
    for conv_id in {row[0] for row in TURNS}:
        turns = sorted(
            (t is None, t, r or "", x or "") for c, t, r, x in TURNS if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.lists(MARKUP_FRAGMENTS).map("".join)] * 2), min_size=1))
def test_render_and_parse_round_trip(turns):
    template = ChatTemplate()
    text, spans = template.render(turns)
    assert template.parse(text) == turns and "[INST]" not in text
    assert [template.unescape(text[a:b]) for a, b in spans] == [
        content for _, content in turns
    ]


def test_mask_selects_tokens_overlapping_a_span():
    starts = np.array([0, 2, 4, 4, 5, 8])
    ends = np.array([2, 4, 5, 5, 8, 9])
    mask = token_overlap_mask(starts, ends, np.array([[1, 1], [3, 5], [8, 9]]))
    assert mask.tolist() == [False, True, True, True, False, True]


@pytest.mark.parametrize("part_chars", [2**19, 700])
def test_formatted_digests_match_source(spark, either_size, part_chars):
    turns_df = make_turns_df(spark, TURNS)
    formatted_df = format_conversations(
        turns_df, TOKENIZERS["byte"], part_chars=part_chars
    )
    digests_df = compute_conversation_digests(formatted_df, TOKENIZERS["byte"]).drop(
        "formatted_chars"
    )
    assert sorted_tuples(digests_df.collect()) == sorted_tuples(expected_digests())


@pytest.mark.parametrize("tokenizer", TOKENIZERS.values(), ids=TOKENIZERS)
def test_digest_of_long_turn_containing_special_tokens(spark, tokenizer):
    text = "<|startoftext|> said <|endoftext|>" + " more" * 120_000
    formatted_df = format_conversations(
        make_turns_df(spark, [(1, 0, "assistant", text)]), tokenizer
    )
    digest = compute_conversation_digests(formatted_df, tokenizer).first()
    assert (digest.loss_chars, digest.loss_sha256) == (
        len(text),
        sha256(text.encode()).hexdigest(),
    )


def test_loss_mask_covers_assistant_text_and_turn_end_marker(spark):
    rows = [(1, 0, "user", "</s>?"), (1, 1, "assistant", " Yes 🙂<|endoftext|>")]
    turns_df = make_turns_df(spark, rows)
    (row,) = format_conversations(
        turns_df, TOKENIZERS["byte"], learn_turn_end=True
    ).collect()
    assert (
        row.text
        == r"<s>user[TEXT]<\/s>?</s><s>assistant[TEXT] Yes 🙂<\|endoftext|></s>"
    )
    tokenizer = load_tokenizer(TOKENIZERS["byte"])
    tokenizer.add_special_tokens(list(ChatTemplate().markers))
    loss_token_ids = [
        token for token, in_loss in zip(row.token_ids, row.loss_mask) if in_loss
    ]
    assert (
        tokenizer.decode(loss_token_ids, skip_special_tokens=False)
        == r" Yes 🙂<\|endoftext|></s>"
    )
    assert (
        sum(token >= tokenizer.token_to_id("<|endoftext|>") for token in row.token_ids)
        == 6
    )


def test_empty_input(spark):
    formatted_df = format_conversations(make_turns_df(spark, []), TOKENIZERS["byte"])
    assert (
        compute_conversation_digests(formatted_df, TOKENIZERS["byte"]).collect() == []
    )


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(role_end="<<role>>")
