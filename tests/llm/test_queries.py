"""Test the queries on the sample corpus against reference implementations and held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kerbline.jobs import get_reference_sql
from kerbline.llm import queries
from tests.llm import test_near_duplicates, test_repeats
from tests.llm.corpora import TOKENIZERS, sorted_tuples
from tests.llm.plain_versions import collocation_rows, simhash_rows


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.1"


def column_by_id(data_dir, table, key, column):
    columns = pq.read_table(
        data_dir / f"{table}.parquet", columns=[key, column]
    ).to_pydict()
    return dict(zip(columns[key], columns[column]))


@pytest.fixture
def small(data_root) -> tuple[str, dict[int, str]]:
    """Return the smallest sample's directory and its texts keyed by document ID."""
    data_dir = data_root / "sf0.001"
    return str(data_dir), column_by_id(data_dir, "documents", "doc_id", "text")


def test_near_duplicate_groups(spark, small):
    data_dir, texts = small
    expected = test_near_duplicates.brute_force_near_duplicates(list(texts.items()), 2)
    assert sorted_tuples(
        queries.near_duplicates(spark, data_dir).collect()
    ) == sorted_tuples(expected)


def test_token_counts(spark, small):
    (data_dir, texts), tokenizer = small, Tokenizer.from_file(TOKENIZERS["byte"])
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    assert sorted_tuples(
        queries.token_counts(spark, data_dir).collect()
    ) == sorted_tuples(
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 512)
        for doc_id, text in texts.items()
    )


def test_packed_pieces(spark, small):
    (data_dir, texts), tokenizer = small, Tokenizer.from_file(TOKENIZERS["word"])
    remaining = {
        doc_id: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for doc_id, t in texts.items()
    }
    for piece in sorted(queries.packed_pieces(spark, data_dir).collect()):
        token_ids = remaining[piece.doc_id]
        assert piece.doc_tokens - piece.start == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[: piece.length], "<u4").tobytes()
        )
        del token_ids[: piece.length]
    assert not any(remaining.values())


def test_repeated_substrings(spark, small):
    data_dir, texts = small
    assert sorted_tuples(
        queries.repeated_substrings(spark, data_dir).collect()
    ) == sorted_tuples(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in test_repeats.brute_force_repeats(
            list(texts.items()), 200
        )
    )


def test_simhash_duplicates(spark, small):
    data_dir, texts = small
    assert sorted_tuples(
        queries.simhash_duplicates(spark, data_dir).collect()
    ) == sorted_tuples(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in simhash_rows(texts.items(), 4)
    )


def test_collocations(spark, data_root):
    documents = pq.read_table(data_root / "sf0.01/documents.parquet")
    expected = collocation_rows(
        zip(documents["lang"].to_pylist(), documents["text"].to_pylist())
    )
    actual = queries.collocations(spark, str(data_root / "sf0.01")).collect()
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        sql_rows = connection.sql(get_reference_sql(queries.collocations)).fetchall()
    assert (
        sorted_tuples(actual)
        == sorted_tuples(expected)
        == sorted_tuples(sql_rows)
        != []
    )


def test_held_out_language_accuracy(spark, sample):
    labels = column_by_id(sample, "documents", "doc_id", "lang")
    rows = queries.languages(spark, str(sample)).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_held_out_toxicity_precision_and_recall(spark, sample):
    labels = column_by_id(sample, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, str(sample)).filter("held_out").collect()
    predicted, toxic = np.array(
        [(r.predicted, labels[r.doc_id]) for r in rows if r.doc_id in labels]
    ).T
    assert (predicted & toxic).sum() > 0.9 * max(predicted.sum(), toxic.sum())


def test_nearest_vectors_recall(spark, sample):
    vectors = column_by_id(sample, "embeddings", "vec_id", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    expected = {
        (query_id, neighbor_id)
        for query_id in ids[ids % 100 == 0]
        for neighbor_id in ids[
            np.linalg.norm(points - vectors[query_id], axis=1).argsort()[1:11]
        ]
    }
    actual = (
        queries.nearest_vectors(spark, str(sample))
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)
