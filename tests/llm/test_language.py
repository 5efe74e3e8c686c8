"""Tests for language identification, using synthetic languages."""

import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest
import zstandard

from kerbline.llm.language import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    sorted_tuples,
    make_documents_df,
    frame,
    edge_case_rows,
    random_text,
)


def make_labelled_df(spark, rows):
    return frame(spark, rows, text=pa.string(), lang=pa.string())


def training_rows():
    rng = random.Random(0)
    rows = [
        (random_text(rng, 300, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    return [*rows, (None, "aa"), ("123", "digits"), ("no label", None)]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(make_labelled_df(spark, training_rows()))


def test_identifies_language_of_unseen_texts(spark, dictionaries):
    rng = random.Random(1)
    cases = [
        (lang, random_text(rng, n, lang))
        for lang in SYLLABLES
        for n in (4, 25, 200, 20_000)
    ]
    cases.append(
        ("bb", f"{random_text(rng, 1000, 'aa')} {random_text(rng, 9000, 'bb').upper()}")
    )
    docs_df = make_documents_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    predictions = sorted(identify_languages(docs_df, dictionaries).collect())
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in cases]
    assert all(0 < row.score < 1 and not row.rejected for row in predictions)


def test_rejects_low_margin_predictions_and_texts_without_letters(spark, dictionaries):
    valid_row = (5, random_text(random.Random(2), 80))
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + ½"),
            (4, "漢字かな交じり文"),
            valid_row,
            valid_row,
        ],
    )
    predictions = sorted(identify_languages(docs_df, dictionaries).collect())
    assert [tuple(row)[1:] for row in predictions[:3]] == [("und", 0, True)] * 3
    assert predictions[3].rejected and predictions[3].lang_pred in SYLLABLES
    identified_df = drop_unidentified(docs_df, dictionaries)
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [5, 5]


def test_returns_one_prediction_per_edge_case_row(spark, dictionaries):
    result_df = identify_languages(
        make_documents_df(spark, edge_case_rows()), dictionaries
    ).select("doc_id")
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        row[:1] for row in edge_case_rows()
    )


def test_dictionaries_ignore_row_order_and_duplicates(spark, dictionaries):
    rows = training_rows()
    (block,) = dictionaries.blocks()
    assert list(
        fit_dictionaries(make_labelled_df(spark, rows[::-1] + rows[:1] * 50)).blocks()
    ) == [block]
    assert [lang for _, lang, _ in block] == list(SYLLABLES)


def reference_prediction(text: str, block) -> tuple[str, float]:
    normalized = (
        f" {' '.join(re.findall(r'[a-z\x80-\U0010ffff]+', text.lower()))} ".encode()
    )
    frames = [
        normalized[start : start + 2048] for start in range(0, len(normalized), 2048)
    ]
    sizes = []
    for rank, lang, content in block:
        zstd_dict = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        zstd_dict.precompute_compress(level=6)
        compress = zstandard.ZstdCompressor(
            6, zstd_dict, write_content_size=False
        ).compress
        padded = [*frames[:-1], frames[-1] + b" " * 64]
        sizes.append((sum(len(compress(frame)) - 9 for frame in padded), rank, lang))
    best, second, *_ = sorted(sizes)
    return best[2], 1 - best[0] / second[0]


@pytest.mark.parametrize("block_size", [256, 101])
def test_multi_block_predictions_match_reference(spark, block_size):
    rng = random.Random(4)
    alphabets = {
        f"l{n}": rng.sample("abcdefghijklmnopqrstuvwxyzæøå", 3) for n in range(300)
    }
    texts = {
        lang: "".join(rng.choices([*alphabet, " "], k=300))
        for lang, alphabet in alphabets.items()
    }
    model = fit_dictionaries(
        make_labelled_df(spark, [(text, lang) for lang, text in texts.items()])
    )
    (full_block,) = replace(model, block_size=300).blocks()
    rows = [(n, f"{texts[f'l{n}'][50:200].upper()}, 12") for n in range(0, 300, 19)]
    predictions = identify_languages(
        make_documents_df(spark, rows), replace(model, block_size=block_size)
    )
    predictions = sorted(row[:3] for row in predictions.collect())
    assert predictions == [
        (n, *reference_prediction(text, full_block)) for n, text in rows
    ]
    assert [lang for _, lang, _ in predictions] == [f"l{n}" for n, _ in rows]


def test_breaks_ties_by_language_frequency(spark):
    text = random_text(random.Random(5), 100)
    tied_model = fit_dictionaries(
        make_labelled_df(spark, [(text, "aa"), (text, "zz"), (text, "zz")])
    )
    assert identify_languages(
        make_documents_df(spark, [(1, text)]), tied_model
    ).first() == (1, "zz", 0, True)


def test_single_language_empty_model_and_empty_input(spark, dictionaries, caplog):
    docs_df = make_documents_df(spark, [(1, random_text(random.Random(3), 50))])
    single_lang_model, empty_model = (
        fit_dictionaries(make_labelled_df(spark, rows))
        for rows in (training_rows()[:20], [])
    )
    assert not identify_languages(docs_df, single_lang_model).first().rejected
    assert identify_languages(docs_df, empty_model).first()[1:] == ("und", 0, True)
    assert (
        drop_unidentified(docs_df, empty_model).count() == 1
        and "none is dropped" in caplog.text
    )
    assert (
        identify_languages(make_documents_df(spark, []), dictionaries).collect() == []
    )
