"""Chat formatting with offset-aligned loss masks.

Each conversation is rendered as a single text and encoded once, so its tokens match what a model
would see. The mask is computed by binary search between the sorted turn offsets from the renderer
and the sorted token offsets from the tokenizer.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.chunks import load_tokenizer
from kerbline.llm.frames import TEXT
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import scan, total
from kerbline.operators.skew import has_large_group
from kerbline.session import shuffle_partitions

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "token_starts": pa.list_(pa.int32()),
        "token_ends": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_CHARS_PER_BATCH = 2**20


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `turn_start`, role, `role_end`, text, `turn_end`.

    The three markers are special tokens. Any marker or `reserved` string in a role or text is
    escaped by inserting a backslash after its first character, in addition to any backslashes
    already there. This prevents turn injection and keeps the escaping reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        control_strings = (*self.markers, *self.reserved)
        start_chars = {control[:1] for control in control_strings} | {"\\"}
        if len(set(self.markers)) < 3 or any(
            len(c) < 2 or c[0] == "\\" or start_chars & set(c[1:])
            for c in control_strings
        ):
            raise ValueError(
                "Control strings must differ, and none may begin inside another"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.role_end, self.turn_end

    def for_tokenizer(self, tokenizer_path: str) -> Self:
        """Return a copy of the template that also reserves the tokenizer's special tokens."""
        added_tokens = (
            load_tokenizer(tokenizer_path).get_added_tokens_decoder().values()
        )
        special_tokens = (token.content for token in added_tokens if token.special)
        return replace(
            self, reserved=tuple(dict.fromkeys((*self.reserved, *special_tokens)))
        )

    @cached_property
    def _opener(self) -> str:
        """Regex that matches the first character of a control string, escaped or not."""
        control_strings = (*self.markers, *self.reserved)
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in control_strings
        )

    def escape(self, text: str) -> str:
        return re.sub(self._opener, r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._opener})\\", r"\1", text)

    def render(self, turns: Sequence[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the start and end offsets of each turn's text."""
        parts = []
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.role_end
            parts += [header, self.escape(text), self.turn_end]
        return "".join(parts), np.cumsum(list(map(len, parts))).reshape(-1, 3)[:, :2]

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse the text produced by `render` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.role_end))) for turn in turns]


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    learn_turn_end: bool = False,
    part_chars: int = 2**19,
) -> DataFrame:
    """Render, encode and mask the conversations in `turns_df` (`conv_id`, `turn`, `role`, `text`).

    Each output row has `conv_id`, the rendered `text`, and the per-token arrays `token_ids`,
    `token_starts`, `token_ends` (code point offsets into `text`) and `loss_mask`. The mask covers
    the text of turns in `loss_roles`, plus their end marker if `learn_turn_end` is set. Markers
    missing from the tokenizer get the next free ids, and the tokenizer's own special tokens are
    escaped like `template.reserved`.

    A conversation longer than `part_chars` characters is split at turn boundaries into several
    rows, with increasing `part` and `is_whole` set to false. Because every turn ends in a special
    token, splitting does not change the tokens. A single turn is never split, however long it is,
    and nothing is truncated.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. A null role or text
    is treated as empty, duplicate rows are kept as separate turns, and rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    tokenizer, template = load_tokenizer(tokenizer_path), template.for_tokenizer(
        tokenizer_path
    )
    tokenizer.add_special_tokens(list(template.markers))
    broadcast_tokenizer = turns_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_row(row: dict) -> dict:
        turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
        text, spans = template.render(turns)
        loss_spans = spans[[role in loss_roles for role, _ in turns]]
        loss_spans[:, 1] += len(template.turn_end) * learn_turn_end
        encoding = broadcast_tokenizer.value.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int32).T.copy()
        return row | {
            "text": text,
            "token_ids": np.array(encoding.ids, np.int32),
            "token_starts": starts,
            "token_ends": ends,
            "loss_mask": token_overlap_mask(starts, ends, loss_spans),
        }

    def encode_batches(batches):
        encoded_rows, n_chars = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                encoded_rows.append(encode_row(row.as_py()))
                if (
                    n_chars := n_chars + len(encoded_rows[-1]["text"])
                ) > _CHARS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(encoded_rows, _FORMATTED_SCHEMA)
                    encoded_rows, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(encoded_rows, _FORMATTED_SCHEMA)

    parts_df = _split_into_parts(turns_df, sum(map(len, template.markers)), part_chars)
    return parts_df.mapInArrow(encode_batches, from_arrow_schema(_FORMATTED_SCHEMA))


def token_overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Token offsets must be sorted."""
    mask = np.zeros(len(starts), bool)
    spans = spans[spans[:, 0] < spans[:, 1]]
    first_tokens = np.searchsorted(ends, spans[:, 0], side="right")
    for first, stop in zip(
        first_tokens, np.searchsorted(starts, spans[:, 1], side="left")
    ):
        mask[first:stop] = True
    return mask


def _split_into_parts(
    turns_df: DataFrame, marker_chars: int, part_chars: int
) -> DataFrame:
    """Assign turns to parts by their start offset and collect each part's `turns` in order."""
    df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        f"{TEXT} AS text",
    ).selectExpr("*", f"length(role) + length(text) + {marker_chars} AS size")
    n_partitions = shuffle_partitions(turns_df.sparkSession)
    order_by = ["turn IS NULL", "turn", "role", "text"]
    # Encoding is far more expensive than the data size suggests, so use a fixed partition count.
    if is_skewed := has_large_group(df, ["conv_id"]):
        df = df.selectExpr("*", "spark_partition_id() AS origin")
        order_by.append("origin")
    else:
        df = df.repartition(n_partitions, "conv_id")
    cumulative_df = scan(df, ["conv_id"], order_by, is_skewed, end=total("size"))
    assigned_df = cumulative_df.selectExpr(
        "*", f"(end - size) DIV {part_chars} AS part"
    )
    return summarise(
        (
            assigned_df.repartition(n_partitions, "conv_id", "part")
            if is_skewed
            else assigned_df
        ),
        ["conv_id", "part"],
        is_whole=f"max(end) < {part_chars}",
        turns="sort_array(collect_list(struct(end, role, text)))",
    )
