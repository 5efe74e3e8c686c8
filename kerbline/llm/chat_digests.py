"""Digests of formatted conversations, used to audit them against the source data."""

import hashlib
from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.chat import ChatTemplate
from kerbline.llm.frames import materialize

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_PART_SCHEMA = pa.schema(
    {"part": pa.int64(), "text": pa.string(), "learned": pa.string()}
)


def compute_conversation_digests(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Digest each conversation from `format_conversations`, using only its text and loss mask.

    Returns one row per conversation. `n_turns` and `turns_sha256` (over role, newline, text,
    newline for each turn) come from parsing the text. `loss_chars` and `loss_sha256` cover the
    unescaped text selected by the loss mask, and `formatted_chars` is the total rendered length.
    SHA-256 is sequential, so the parts of a very long conversation are streamed through a single
    task, one at a time.

    Pass the tokenizer and template used for formatting, as together they determine the escaping.
    """
    template = template.for_tokenizer(tokenizer_path)
    combined_schema = pa.unify_schemas([_DIGEST_SCHEMA, _PART_SCHEMA])

    def process_row(row: pa.StructScalar) -> dict:
        part = {name: row[name].as_py() for name in ("conv_id", "part", "text")}
        loss_spans = _masked_spans(row)
        part["learned"] = "".join(
            template.unescape(part["text"][start:end]) for start, end in loss_spans
        )
        return (
            _digest_conversation(part["conv_id"], [part], template)
            if row["is_whole"].as_py()
            else part
        )

    def process_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(process_row, batch.to_struct_array())), combined_schema
            )

    def digest_parts(batches):
        parts = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            yield pa.RecordBatch.from_pylist(
                [_digest_conversation(conv_id, conv_parts, template)], _DIGEST_SCHEMA
            )

    df = formatted_df.drop("token_ids").mapInArrow(
        process_batches, from_arrow_schema(combined_schema)
    )
    df = materialize(df).rows
    parts_df = (
        df.where("part IS NOT NULL")
        .select("conv_id", *_PART_SCHEMA.names)
        .repartition("conv_id")
    )
    sorted_parts_df = parts_df.sortWithinPartitions("conv_id", "part")
    multipart_digests_df = sorted_parts_df.mapInArrow(
        digest_parts, from_arrow_schema(_DIGEST_SCHEMA)
    )
    return (
        df.where("part IS NULL")
        .select(*_DIGEST_SCHEMA.names)
        .union(multipart_digests_df)
    )


def _masked_spans(row: pa.StructScalar) -> Iterable[tuple[int, int]]:
    """Return the character span of each run of tokens whose `loss_mask` is true."""
    mask, starts, ends = (
        row[name].values.to_numpy(zero_copy_only=False)
        for name in ("loss_mask", "token_starts", "token_ends")
    )
    run_boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return zip(starts[run_boundaries[::2]], ends[run_boundaries[1::2] - 1])


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(part["learned"].encode())
        loss_chars += len(part["learned"])
        formatted_chars += len(part["text"])
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
