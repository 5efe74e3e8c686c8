"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbline.scratch import stage
from tests.llm.corpora import (
    TOKENIZERS,
    sorted_tuples,
    frame,
    random_text,
    perturb_words,
)

RNG = random.Random(8)
ORIGINAL, PASSAGE, ITEM, OTHER = (
    random_text(RNG, n_words) for n_words in (300, 70, 20, 80)
)
CLEAN_DOCS = [
    (1, ORIGINAL),
    (2, OTHER),
    (2, random_text(RNG, 20_000)),
    (None, random_text(RNG, 90)),
]
DOCS_WITHOUT_PASSAGE = [
    (5, f"{random_text(RNG, 200)}!"),
    (6, f"{random_text(RNG, 200)}?"),
]
CONTAMINATED_DOC = (
    7,
    f"{random_text(RNG, 100)} {ITEM.upper()} {random_text(RNG, 100)}",
)
DUPLICATE_DOCS = [(2, OTHER), (3, ORIGINAL), (4, perturb_words(RNG, ORIGINAL, 2))]
NO_LANGUAGE_DOCS = [(8, None), (9, ""), (10, "12 345 !!")]
DOCS_WITH_PASSAGE = [(doc_id, text + PASSAGE) for doc_id, text in DOCS_WITHOUT_PASSAGE]


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows) -> str:
        labelled_rows = [
            (n, text, None if n == 3 else "aa", len(text or "")) for n, text in rows
        ]
        schema = dict(
            doc_id=pa.int64(), text=pa.string(), lang=pa.string(), n_chars=pa.int64()
        )
        frame(spark, labelled_rows, **schema).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = frame(
            spark, [(1, ITEM), (None, None)], item_id=pa.int64(), text=pa.string()
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_its_injected_case(spark, corpus):
    data_dir = corpus(
        [
            *CLEAN_DOCS,
            *DOCS_WITH_PASSAGE,
            CONTAMINATED_DOC,
            *DUPLICATE_DOCS,
            *NO_LANGUAGE_DOCS,
        ]
    )
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        [*CLEAN_DOCS, *DOCS_WITH_PASSAGE, CONTAMINATED_DOC, *DUPLICATE_DOCS],
        [*CLEAN_DOCS, *DOCS_WITH_PASSAGE, CONTAMINATED_DOC],
        [*CLEAN_DOCS, *DOCS_WITHOUT_PASSAGE, CONTAMINATED_DOC],
        [*CLEAN_DOCS, *DOCS_WITHOUT_PASSAGE],
    ]
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_filter), expected in zip(filters, expected_by_stage, strict=True):
        docs_df = stage(apply_filter(spark, docs_df, data_dir)).rows
        assert docs_df.dtypes == source_df.dtypes
        actual = docs_df.select("doc_id", "text", "n_chars").collect()
        assert sorted_tuples(actual) == sorted_tuples(
            (*row, len(row[1])) for row in expected
        )
    first_segments_df = (
        pack(spark, docs_df, data_dir).filter("start = 0").select("doc_id")
    )
    assert sorted_tuples(first_segments_df.collect()) == sorted_tuples(
        row[:1] for row in expected_by_stage[-1]
    )


def test_end_to_end_packs_exactly_the_tokens_of_cleaned_documents(spark, corpus):
    data_dir = corpus(
        [
            *CLEAN_DOCS[:2],
            *DOCS_WITH_PASSAGE,
            CONTAMINATED_DOC,
            *DUPLICATE_DOCS,
            *NO_LANGUAGE_DOCS,
        ]
    )
    tokens_by_doc = defaultdict(list)
    for segment in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc[segment.doc_id] += np.frombuffer(
            segment.token_ids, "<u4"
        ).tolist()
    tokenizer = Tokenizer.from_file(TOKENIZERS["word"])
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in [*CLEAN_DOCS[:2], *DOCS_WITHOUT_PASSAGE]
    }


def test_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
