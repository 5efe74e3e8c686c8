"""Test toxicity scoring. The insults are nonsense words made up for these tests."""

import random
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm.toxicity import fit_toxicity, score_toxicity, word_pieces
from tests.llm.corpora import (
    sorted_tuples,
    make_documents_df,
    frame,
    edge_case_rows,
    random_text,
)

INSULTS = ["grubnik", "grubnok", "Zlorp", "vexwad"]


def labelled_rows(seed, n_docs, insults=INSULTS):
    """Yield labelled rows where every fourth text has insults or a toxic bigram of individually harmless words."""
    rng = random.Random(seed)
    for n in range(n_docs):
        words = [*random_text(rng, rng.randint(30, 150)).split(), "wet", "sock"]
        rng.shuffle(words)
        for _ in range(3 * (n % 4 == 0)):
            words.insert(
                rng.randrange(len(words)), rng.choice(insults) if n % 8 else "wet sock"
            )
        yield 100 + n, " ".join(words), int(n % 4 == 0)


def fit(spark, rows, extra_labels=(), **kwargs):
    label_rows = [*((doc_id, toxic) for doc_id, _, toxic in rows), *extra_labels]
    labels_df = frame(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32())
    return fit_toxicity(make_documents_df(spark, rows), labels_df, **kwargs)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, list(labelled_rows(0, 400)))


def test_classifies_held_out_texts_with_unseen_word_forms(spark, model):
    rows = list(labelled_rows(1, 200, ["grubnikky", "ZLORPS", "vexwads"]))
    scores = sorted(score_toxicity(make_documents_df(spark, rows), model).collect())
    assert (
        np.mean([(s.score >= 0.5) == toxic for s, (*_, toxic) in zip(scores, rows)])
        >= 0.97
    )


def passes_g_test(counts: list[int], totals: list[int]) -> bool:
    """Return whether a G-test finds an n-gram over four times as frequent in one class as in the other."""
    for (count, other_count), (total, other_total) in (
        (counts, totals),
        (counts[::-1], totals[::-1]),
    ):
        expected = (count + other_count) * 4 * total / (4 * total + other_total)
        cells = ((count, expected), (other_count, count + other_count - expected))
        if (
            count > expected
            and 2 * sum(n * log(n / mean) for n, mean in cells if n) > 6.63
        ):
            return True
    return False


def reference_kneser_ney(rows):
    """Return a function computing the per-class Kneser-Ney P(token | context) from in-memory counts."""
    (
        bigram_counts,
        bigram_doc_freqs,
        token_doc_freqs,
        continuation_counts,
        context_counts,
        backoff_mass,
    ) = ([Counter(), Counter()] for _ in range(6))
    for text, c in {row[1:] for row in rows}:
        bigram_counts[c].update(bigrams := list(pairwise([0, *word_pieces(text)])))
        bigram_doc_freqs[c].update(set(bigrams))
        token_doc_freqs[c].update(token for _, token in set(bigrams))
    totals = [counts.total() for counts in bigram_doc_freqs]

    def prune_and_discount(counts: Counter, doc_freqs: list[Counter]) -> Counter:
        significant_keys = (
            key
            for key in counts
            if passes_g_test([freqs[key] for freqs in doc_freqs], totals)
        )
        return Counter({key: counts[key] - 0.75 for key in significant_keys})

    discounted_bigrams = [
        prune_and_discount(counts, bigram_doc_freqs) for counts in bigram_counts
    ]
    for c in (0, 1):
        for (context, token), n in bigram_counts[c].items():
            continuation_counts[c][token] += 1
            context_counts[c][context] += n
            backoff_mass[c][context] += n - discounted_bigrams[c][context, token]
    discounted_tokens = [
        prune_and_discount(counts, token_doc_freqs) for counts in continuation_counts
    ]
    pooled_counts = (
        continuation_counts[0]
        + continuation_counts[1]
        - discounted_tokens[0]
        - discounted_tokens[1]
    )

    def probability(c: int, context: int, token: int) -> float:
        backoff = (continuation_counts[c].total() - discounted_tokens[c].total()) / (
            pooled_counts.total() + 1
        )
        unigram_prob = (
            discounted_tokens[c][token] + backoff * pooled_counts.get(token, 1)
        ) / continuation_counts[c].total()
        if not context_counts[c][context]:
            return unigram_prob
        return (
            discounted_bigrams[c][context, token]
            + backoff_mass[c][context] * unigram_prob
        ) / context_counts[c][context]

    return probability


def test_log_likelihoods_match_reference(spark, model):
    probability = reference_kneser_ney(list(labelled_rows(0, 400)))
    rows = list(labelled_rows(1, 24, ["grubnikky", "unheard"]))
    scores = sorted(score_toxicity(make_documents_df(spark, rows), model).collect())
    for actual, (_, text, _) in zip(scores, rows, strict=True):
        bigrams = list(pairwise([0, *word_pieces(text)]))
        expected = [
            np.mean([log(probability(c, *bigram)) for bigram in bigrams])
            for c in (0, 1)
        ]
        assert [actual.ordinary_loglik, actual.toxic_loglik] == pytest.approx(expected)


def test_probabilities_sum_to_one_for_each_class_and_context(model):
    start, *tokens = range(len(model.tokens) + 1)
    assert len(model.bigrams) > 0
    for context in (start, *tokens):
        probs = model.probabilities(np.full(len(tokens), context), np.array(tokens))
        assert (probs > 0).all() and probs.sum(axis=1) == pytest.approx([1, 1])


@pytest.mark.parametrize("max_entries", [1, 150])
def test_scores_are_independent_of_broadcast_limit(spark, model, max_entries):
    small_model = fit(spark, list(labelled_rows(0, 400)), max_entries=max_entries)
    docs_df = make_documents_df(spark, [*labelled_rows(1, 40), *edge_case_rows()])
    actual, expected = (
        sorted_tuples(score_toxicity(docs_df, m).collect())
        for m in (small_model, model)
    )
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9
    )
    assert len(small_model.tokens) - 1 <= max_entries < len(model.tokens)
    assert len(small_model.bigrams) <= max_entries


def test_learns_insult_seen_in_only_one_context(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            f"{random_text(rng, 40)} you big {'zlorp' * (n % 4 == 0)} {random_text(rng, 5)}",
            int(n % 4 == 0),
        )
        for n in range(240)
    ]
    scores = score_toxicity(
        make_documents_df(spark, rows[200:]), fit(spark, rows[:200])
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(200, 240, 4))


def test_counts_every_occurrence_of_high_frequency_bigram(spark):
    rows = [(n, "wet sock " * 2000 + str(n), 1) for n in range(20)]
    model = fit(
        spark, rows + [(n, "dry hat " * 2000 + str(n), 0) for n in range(20, 40)]
    )
    wet_index = model.tokens.tolist().index(*word_pieces("wet"))
    assert model.rest[:, wet_index] == pytest.approx([1, 0.75 / 40_000])


def test_duplicate_texts_and_invalid_labels_do_not_affect_counts(spark, model):
    rows = list(labelled_rows(0, 400))
    rows += [(1000 + n, *rows[0][1:]) for n in range(200)] + [
        (1, None, 1),
        (None, "zlorp", 0),
    ]
    refit_model = fit(spark, rows, [(100, 0), (100, 1), (101, None), (5, 1)])
    assert np.array_equal(refit_model.unigram, model.unigram) and np.array_equal(
        refit_model.kept, model.kept
    )


def test_edge_case_rows_score_below_threshold(spark, model):
    scores = score_toxicity(make_documents_df(spark, edge_case_rows()), model).collect()
    assert sorted_tuples(row[:1] for row in scores) == sorted_tuples(
        row[:1] for row in edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert all((row.n_tokens == 0) == (row.toxic_loglik is None) for row in scores)


@pytest.mark.parametrize("rows", [[], [(1, "only ordinary text", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, rows):
    model = fit(spark, rows)
    assert (
        score_toxicity(make_documents_df(spark, [(1, "grubnik")]), model).first().score
        < 0.5
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
