"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

A document of 5,000 tokens is split into sequences of 4096, 512, 256, 128 and 8. Sequences of equal
length form a bucket, from which a trainer samples batches with a constant token count (Pouransari
et al., "Dataset Decomposition", 2024).
"""

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import array_from_offsets, sizes_to_offsets, slice_text_batches
from kerbline.llm.chunks import (
    ChunkConverter,
    get_added_token_strings,
    load_tokenizer,
    make_latin_pretokenizer,
    works_by_chunks,
)
from kerbline.llm.frames import select_document_texts, materialize
from kerbline.operators.frames import summarise
from kerbline.operators.ordered import scan, split_hint, total
from kerbline.operators.skew import skew_safe_join

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, number long"
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document (`doc_id`, `text`), append `eos_id` and split it into sequences.

    Returns one row per sequence: `doc_id`, `start` (token offset in the document), `length` (a
    power of two that also identifies the bucket), `doc_tokens`, `token_ids` (little-endian uint32)
    and `sequence_id`. Sequence ids are contiguous from 0 and ordered by bucket, longest first, so
    a batch is a range of ids. Token data is never shuffled.

    A null or empty text produces only `eos_id`. Every row is packed, including duplicates and rows
    with a null id. A very long text is tokenized in full by a single task, with no limit on the
    number of sequences. Other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer = load_tokenizer(tokenizer_path)
    added_tokens = get_added_token_strings(tokenizer)
    can_chunk = works_by_chunks(tokenizer)
    pretokenize = make_latin_pretokenizer(tokenizer)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def encode_chunks(chunks: list[str]) -> list[bytes]:
        words = pretokenize(chunks)
        encode_text = tokenizer_bc.value.encode
        tokenize_word = tokenizer_bc.value.model.tokenize
        ids_per_chunk = (
            (
                [token.id for token in tokenize_word(words[chunk])]
                if chunk in words
                else encode_text(chunk, add_special_tokens=False).ids
            )
            for chunk in chunks
        )
        return [array("I", ids).tobytes() for ids in ids_per_chunk]

    def pack_partition(batches):
        tokenize = ChunkConverter(encode_chunks, added_tokens, can_chunk)
        bucket_counts = np.zeros_like(bucket_lengths)
        for batch in slice_text_batches(batches):
            data, offsets = tokenize(batch["text"])
            token_ids = np.insert(
                data.view(np.uint32), offsets[1:] // _ID_BYTES, eos_id
            )
            yield _pieces(
                batch["doc_id"],
                token_ids,
                np.diff(offsets) // _ID_BYTES + 1,
                bucket_lengths,
                bucket_counts,
            )

    sequences = select_document_texts(docs).mapInArrow(pack_partition, _PIECE_SCHEMA)
    return _assign_global_ids(
        materialize(sequences.selectExpr("*", "spark_partition_id() AS task")).rows
    )


def _pieces(
    doc_ids, token_ids, doc_sizes, bucket_lengths, bucket_counts
) -> pa.RecordBatch:
    """Split documents into sequences, updating the task's running `bucket_counts` in place."""
    counts = doc_sizes[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    doc_idx, buckets = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
    )
    offsets = sizes_to_offsets(bucket_lengths[buckets])
    local_ids = np.empty_like(buckets)
    for bucket, count in enumerate(counts.sum(axis=0)):
        local_ids[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
        bucket_counts[bucket] += count
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": offsets[:-1] - sizes_to_offsets(doc_sizes)[doc_idx],
            "length": bucket_lengths[buckets],
            "doc_tokens": doc_sizes[doc_idx],
            "token_ids": array_from_offsets(
                token_ids.astype("<u4"), offsets * _ID_BYTES, pa.binary()
            ),
            "number": local_ids,
        }
    )


def _assign_global_ids(sequences: DataFrame) -> DataFrame:
    """Convert sequence numbers local to each bucket and task into global sequence ids."""
    group_sizes = materialize(summarise(sequences, ["length", "task"], size="count(*)"))
    running_totals = scan(
        group_sizes.rows,
        [],
        ["-length", "task"],
        split_hint(group_sizes),
        end=total("size"),
    )
    id_offsets = running_totals.selectExpr("length", "task", "end - size AS first_id")
    return skew_safe_join(sequences, id_offsets, ["length", "task"]).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_ids",
        "first_id + number AS sequence_id",
    )
