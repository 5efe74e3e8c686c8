"""Count tokens per document without materializing token IDs.

A tokenizer splits text into pre-tokens, then splits each pre-token into subword pieces
independently of its context. Pieces are therefore counted once per distinct pre-token in the
corpus, and a document's token count is the sum of frequency times piece count over its pre-tokens.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from kerbline.llm.arrays import (
    array_from_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    slice_text_batches,
)
from kerbline.llm.chunks import (
    ChunkConverter,
    get_added_token_strings,
    has_literal_added_tokens,
    load_tokenizer,
    make_latin_pretokenizer,
    works_by_chunks,
)
from kerbline.llm.frames import select_document_texts, materialize
from kerbline.operators.frames import summarise
from kerbline.operators.skew import skew_safe_join

# Sentinel bytes that never occur in UTF-8: a pre-token terminator and an added-token placeholder.
_END, _ADDED = b"\xff", b"\xfe"
_MAX_COMMON_PRETOKEN_LENGTH = 32
_FREQUENCIES_SCHEMA = (
    "doc_id long, n_bytes long, common_tokens long, "
    "rare array<struct<pretoken: binary, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, most_common: int = 2**19
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs` (`doc_id`, `text`).

    Counts match the tokenizer's `encode` without BOS and EOS tokens; a special token string within
    a text counts as one token. Up to `most_common` frequent pre-tokens of at most 32 bytes are
    broadcast for a map-side join, which keeps hot keys out of the shuffle. The rest use a shuffle
    join. This setting never affects the counts.

    Null text is treated as empty. Duplicate rows and rows with a null ID each get their own result.
    Very long texts are processed whole, so task memory grows with text length. Other columns are
    ignored, and empty input returns no rows.
    """
    texts_df = select_document_texts(docs)
    tokenizer = _TwoStageTokenizer(docs.sparkSession, tokenizer_path)
    partial_counts_df = texts_df.mapInArrow(
        tokenizer.occurrences, "pretoken binary, occurrences long"
    )
    pretoken_counts_df = summarise(
        partial_counts_df, ["pretoken"], occurrences="sum(occurrences)"
    )
    count_pieces_udf = arrow_udf(
        lambda pretokens: tokenizer.count_pieces(pretokens), "long"
    )
    vocabulary_df = materialize(
        pretoken_counts_df.withColumn("pieces", count_pieces_udf("pretoken"))
    ).rows
    common_pretokens = docs.sparkSession.sparkContext.broadcast(
        _get_most_common_pretokens(vocabulary_df, most_common)
    )

    def count_frequencies(batches):
        for batch, pretokens, doc_offsets in tokenizer.split(batches):
            yield _count_document_pretokens(
                batch, pretokens, doc_offsets, common_pretokens.value
            )

    frequencies_df = texts_df.mapInArrow(count_frequencies, _FREQUENCIES_SCHEMA)
    documents_df = materialize(
        frequencies_df.selectExpr("*", "monotonically_increasing_id() AS row")
    ).rows
    rare_pretokens_df = skew_safe_join(
        documents_df.selectExpr("row", "inline(rare)"), vocabulary_df, ["pretoken"]
    )
    rare_totals_df = summarise(
        rare_pretokens_df, ["row"], rare_tokens="sum(frequency * pieces)"
    )
    return documents_df.join(rare_totals_df, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


class _TwoStageTokenizer:
    """Exposes pre-tokenization and subword tokenization as separate steps for use on executors."""

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = load_tokenizer(path)
        if not has_literal_added_tokens(tokenizer) or tokenizer.pre_tokenizer is None:
            raise ValueError(
                "The tokenizer needs a pre-tokenizer, and literal added tokens"
            )
        self._added = get_added_token_strings(tokenizer)
        self._cut = works_by_chunks(tokenizer)
        self._at_added = re.compile("|".join(map(re.escape, self._added)) or "(?!)")
        self._spell = make_latin_pretokenizer(tokenizer)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)

    def split(self, batches):
        """Yield each batch slice with its dictionary-encoded pre-tokens and per-row offsets."""
        converter = ChunkConverter(self._pretokens, self._added, self._cut)
        for batch in slice_text_batches(batches):
            data, doc_byte_offsets = converter(batch["text"])
            pretoken_offsets = np.concatenate(
                [[0], np.flatnonzero(data == _END[0]) + 1]
            )
            pretokens = array_from_offsets(
                data, pretoken_offsets, pa.binary()
            ).dictionary_encode()
            yield batch, pretokens, np.searchsorted(pretoken_offsets, doc_byte_offsets)

    def occurrences(self, batches):
        for _, pretokens, _ in self.split(batches):
            counts = np.bincount(pretokens.indices.to_numpy())
            yield pa.record_batch(
                {"pretoken": pretokens.dictionary, "occurrences": counts}
            )

    def count_pieces(self, pretokens: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.value.model.tokenize
        stripped = (pretoken.removesuffix(_END) for pretoken in pretokens.to_pylist())
        return pa.array(
            [1 if p == _ADDED else len(tokenize(p.decode())) for p in stripped],
            pa.int64(),
        )

    def _pretokens(self, chunks: list[str]) -> list[bytes]:
        normalizer = self._tokenizer.value.normalizer
        pre_tokenize = self._tokenizer.value.pre_tokenizer.pre_tokenize_str

        def encode_segment(text: str) -> bytes:
            pretokens = pre_tokenize(
                text if normalizer is None else normalizer.normalize_str(text)
            )
            return b"".join([pretoken.encode() + _END for pretoken, _ in pretokens])

        latin_pretokens = self._spell(chunks)
        return [
            (
                latin_pretokens[chunk].encode() + _END
                if chunk in latin_pretokens
                else (_ADDED + _END).join(
                    map(encode_segment, self._at_added.split(chunk))
                )
            )
            for chunk in chunks
        ]


def _get_most_common_pretokens(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` short pre-tokens, taking whole frequency buckets from the highest down."""
    short_pretokens_df = vocabulary_df.filter(
        f"length(pretoken) <= {_MAX_COMMON_PRETOKEN_LENGTH + len(_END)}"
    )
    bucketed_df = short_pretokens_df.selectExpr(
        "pretoken", "pieces", "int(4 * log2(occurrences)) AS grade"
    )
    bucket_sizes = sorted(bucketed_df.groupBy("grade").count().collect(), reverse=True)
    within_limit = np.cumsum([size for _, size in bucket_sizes]) <= limit
    top_buckets = [
        bucket for (bucket, _), fits in zip(bucket_sizes, within_limit) if fits
    ]
    return (
        bucketed_df.filter(col("grade").isin(top_buckets))
        .drop("grade")
        .toArrow()
        .combine_chunks()
    )


def _count_document_pretokens(
    batch, pretokens, doc_offsets, common_pretokens: pa.Table
) -> pa.RecordBatch:
    """Return each document's token count from common pre-tokens and its rare pre-token frequencies."""
    composite_keys = np.sort(
        offsets_to_segment_ids(doc_offsets) << 32 | pretokens.indices.to_numpy()
    )
    run_starts = np.flatnonzero(run_start_mask(composite_keys))
    doc_indices = composite_keys[run_starts] >> 32
    pretoken_indices = composite_keys[run_starts] & 2**32 - 1
    frequencies = np.diff(run_starts, append=len(composite_keys))
    piece_counts = common_pretokens["pieces"].take(
        pc.index_in(pretokens.dictionary, common_pretokens["pretoken"])
    )
    is_rare = piece_counts.is_null().to_numpy()[pretoken_indices]
    common_token_counts = np.bincount(
        doc_indices,
        frequencies * piece_counts.fill_null(0).to_numpy()[pretoken_indices],
        len(batch),
    )
    rare_entries = pa.StructArray.from_arrays(
        [pretokens.dictionary.take(pretoken_indices[is_rare]), frequencies[is_rare]],
        ["pretoken", "frequency"],
    )
    rare_offsets = np.searchsorted(doc_indices[is_rare], np.arange(len(batch) + 1))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "common_tokens": common_token_counts.astype(np.int64),
            "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
        }
    )
