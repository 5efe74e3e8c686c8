"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Null, empty and very long texts, duplicate rows and empty tables are
handled as documented by each stage's operator; text is never truncated because of its length.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.llm.contamination import drop_leaks
from kerbline.llm.frames import discard, materialize
from kerbline.llm.language import drop_unidentified, fit_dictionaries
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.queries import read_corpus_table, training_sequences
from kerbline.llm.repeats import strip_repeats


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't confidently identified as one of the languages in `lang`.

    If `lang` contains no languages, all documents are kept.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200 bytes or more, and drop documents that become empty."""
    return strip_repeats(docs, length_column="n_chars")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in filter_stages:
        stage_output = materialize(stage(spark, docs, sf_dir))
        discard(*previous_outputs)
        docs = stage_output.rows
        previous_outputs = [stage_output]
    return final_stage(spark, docs, sf_dir)
