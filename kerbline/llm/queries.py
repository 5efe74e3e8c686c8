"""Queries that run the corpus operators on a directory of Parquet tables with standard settings.

The tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `toxic`), `benchmark`
(`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`). Large values are returned as digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.collocations import mine_collocations
from kerbline.llm.contamination import find_leaks
from kerbline.llm.language import fit_dictionaries, identify_languages
from kerbline.llm.near_duplicates import near_duplicate_groups
from kerbline.llm.neighbours import build_indexes, nearest_neighbours
from kerbline.llm.packing import pack_documents
from kerbline.llm.repeats import remove_repeats
from kerbline.llm.simhash import SimHash, simhash_groups
from kerbline.llm.sketches import MinHash
from kerbline.llm.token_counts import count_tokens
from kerbline.llm.toxicity import fit_toxicity, score_toxicity

# Hold out 20% of the documents from training to evaluate model accuracy.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=2))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 512 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return counts.selectExpr("*", "n_tokens > 512 AS over_limit")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Map each document's token ranges to packed sequences of at most 4096 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return training_sequences(docs, tokenizer_dir).drop("token_ids")


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add a checksum per piece. Each sequence holds exactly one piece."""
    packed = pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return packed.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "token_ids",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each one with `vec_id % 100 = 0`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_indexes(vectors), vectors.filter("vec_id % 100 = 0")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_dictionaries(docs.filter(f"NOT {HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with at most 10% of it edited."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models fitted on the labelled training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(
        docs.filter(f"NOT {HELD_OUT}"), labels.filter(f"NOT {HELD_OUT}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (4-word shingles) differ by at most 4 bits."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), SimHash(shingle_words=4)
    )
    hex_expr = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_expr, "component_id")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of 2-4 words with 30+ occurrences."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))
