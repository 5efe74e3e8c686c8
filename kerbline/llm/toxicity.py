"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and on ordinary text.

Tokens are subword pieces, so a known stem is recognised in unseen word forms. For each class c,

    P_c(w | v) = kept_c(v w) / count_c(v .) + rest_c(v) * P_c(w)
    P_c(w)     = kept_c(. w) / count_c(. .) + rest_c    * P_shared(w)

where `kept` is the discounted count and `rest` is the backoff weight.

Bigram occurrences are counted over each class's deduplicated texts, so duplicates have no effect.
Unigrams use continuation counts: the number of distinct tokens that precede them. A class retains
an n-gram's discounted count only if its rate differs significantly between the classes. The test
uses document frequencies, because repeats within a text are not independent evidence. The
remaining mass of both classes (the discounts and all counts of rare or neutral n-grams) is pooled
in a shared backoff distribution. Sampling noise therefore cancels out instead of masking the few
discriminative words.

The models are Spark tables of arbitrary size. Their most frequent entries are broadcast, and each
text is first scored with those alone. Every remaining entry scales a probability by a constant
factor, so the log factors are joined to the text's n-gram frequencies and added as corrections.
"""

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from kerbline.functions.sql import Sql
from kerbline.llm.arrays import (
    SLICE_BYTES,
    find,
    offsets_to_segment_ids,
    run_start_mask,
    slice_bounds,
    sort_order,
    slice_text_batches,
)
from kerbline.llm.chunks import ChunkConverter
from kerbline.llm.frames import (
    apply_per_target,
    expensive_udf,
    discard,
    select_document_texts,
    broadcast_if_small,
    materialize,
)
from kerbline.llm.packets import PACKET_SCHEMA, deal, gather
from kerbline.operators.frames import summarise, union
from kerbline.operators.skew import skew_safe_join
from kerbline.scratch import StagedTable, scratch_scope
from kerbline.session import shuffle_partitions

_DISCOUNT = 0.75
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_PIECE_CHARS = 4
# Tokens are 31-bit hashes; 0 is reserved for the start-of-text token.
_TOKEN_BITS, _START = 31, 0
# An n-gram key packs two tokens into one long. These are the wildcards for each position.
_ANY_BEFORE, _ANY_AFTER = 2**_TOKEN_BITS, 0
_TEXT_BYTES_PER_GROUP = 4 * 2**20
# An n-gram is discriminative if a G-test at the 1% significance level shows that its rate in one
# class is more than four times its rate in the other.
_RATE_RATIO, _CRITICAL_G = 4, 6.63
# Calibration is linear for log-likelihood ratios below this value and logarithmic above it.
_GAP_UNIT = 0.002
_CLASSES = ("ordinary", "toxic")
# A bigram's occurrence count and document frequency in each class.
_COUNT_COLUMNS = (*_CLASSES, "ordinary_texts", "toxic_texts")
_COMMON_SCORES_SCHEMA = (
    "n_tokens long, ordinary_common double, toxic_common double, "
    "rare array<struct<gram: long, frequency: long>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, as arrays over the sorted common `tokens` plus a table of rare n-grams.

    Row 0 of each per-class array is ordinary text and row 1 is toxic text. `unigram` and `rest`
    (the backoff weights) have a final column for unknown tokens. `bigrams` holds sorted, packed
    pairs of indices into `tokens`, and `kept` their discounted probabilities. `rare` holds the
    log-likelihood correction for every other `gram`, or is None if there are none; `begins_rare`
    flags the tokens that may start a rare bigram. `neutral_gap` is the log-likelihood ratio of an
    uninformative token. `slope` and `intercept` calibrate the score.
    """

    tokens: np.ndarray
    unigram: np.ndarray
    rest: np.ndarray
    bigrams: np.ndarray
    kept: np.ndarray
    begins_rare: np.ndarray
    rare: DataFrame | None
    neutral_gap: float
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | previous token) per class for token indices, ignoring rare n-grams."""
        result = self.rest[:, prev_tokens] * self.unigram[:, tokens]
        candidates = np.flatnonzero((self.rest < 1).any(axis=0)[prev_tokens])
        indices = find(
            self.bigrams, prev_tokens[candidates] << _TOKEN_BITS | tokens[candidates]
        )
        is_known = indices < len(self.bigrams)
        result[:, candidates[is_known]] += self.kept[:, indices[is_known]]
        return result


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_entries: int = 2**18
) -> ToxicityModel:
    """Fit a model on all `docs` (`doc_id`, `text`) that appear in `labels` (`doc_id`, `toxic`).

    The most frequent tokens and discriminative bigrams are broadcast, up to `max_entries` of each.
    The rest stay in a staged table and use a shuffle join. This setting never affects scores.

    Null labels and null ids are ignored, and duplicate rows add no n-gram counts. A document with
    conflicting labels is treated as toxic. If no n-gram separates the classes, every score is the
    smoothed fraction of toxic documents, which is below 0.5 when there are no labels.
    """
    valid_labels = labels.filter("toxic IS NOT NULL")
    doc_labels = materialize(
        summarise(valid_labels, ["doc_id"], toxic="max(int(boolean(toxic)))")
    )
    labelled = skew_safe_join(
        select_document_texts(docs), broadcast_if_small(doc_labels), ["doc_id"]
    ).drop("doc_id")
    deduplicated = summarise(labelled, ["text", "toxic"], copies="count(*)")
    training = materialize(deduplicated, size="sum(octet_length(text))")
    bigrams = _count_bigrams(training)
    model = _estimate_model(bigrams, max_entries)
    with scratch_scope():
        scored = _compute_log_likelihoods(training.rows, model)
        binned = scored.selectExpr(
            "toxic",
            "copies",
            f"round({_damped_log_likelihood_ratio(model)}, 1) AS evidence",
        )
        histogram = binned.groupBy("evidence", "toxic").sum("copies").collect()
    slope, intercept = _fit_logistic_regression(
        np.array(sorted(histogram), float).reshape(-1, 3)
    )
    discard(doc_labels, training, bigrams)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each row in `docs` (`doc_id`, `text`) without shuffling the texts.

    Returns `doc_id`, `n_tokens`, `toxic_loglik` and `ordinary_loglik` (per token), and `score`, the
    probability that the text is toxic. A text that is null or has no letters gets null likelihoods
    and a neutral score. Duplicate rows and rows with a null id are each scored separately. Long
    texts are not truncated, so task memory grows with text length. Other columns are ignored, and
    empty input returns no rows.
    """
    scored = _compute_log_likelihoods(select_document_texts(docs), model)
    log_odds = (
        f"{model.slope}D * {_damped_log_likelihood_ratio(model)} + {model.intercept}D"
    )
    return scored.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS score")


def word_pieces(text: str) -> list[int]:
    """Split the text's lowercased words into pieces of up to four letters and hash each piece."""
    return [
        zlib.crc32(word[start : start + _PIECE_CHARS].encode(), start > 0) >> 1 or 1
        for word in _WORD_PATTERN.findall(text.lower())
        for start in range(0, len(word), _PIECE_CHARS)
    ]


def _tokenizer(encode: Callable[[str], list[int]]) -> Callable:
    convert = ChunkConverter(
        lambda chunks: [array("i", encode(c)).tobytes() for c in chunks]
    )

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = convert(texts)
        return data.view(np.int32).astype(np.int64), offsets // 4

    return tokenize


def _get_previous_tokens(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prev_tokens = np.concatenate([[_START], tokens])
    prev_tokens[offsets] = _START
    return prev_tokens[:-1]


def _sum_counts_by_bigram(bigrams: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Return the distinct bigrams and each count column's sums. `bigrams` must be sorted."""
    run_starts = np.flatnonzero(run_start_mask(bigrams))
    return [
        bigrams[run_starts],
        *(np.add.reduceat(column, run_starts) for column in counts),
    ]


def _count_bigrams(training: StagedTable) -> StagedTable:
    """Return one row per bigram with `before`, `token` and the `_COUNT_COLUMNS`."""
    n_groups = max(ceil((training.measures["size"] or 0) / _TEXT_BYTES_PER_GROUP), 1)

    def emit_partial_counts(batches):
        tokenize = _tokenizer(word_pieces)
        for batch in slice_text_batches(batches):
            tokens, offsets = tokenize(batch["text"])
            bigrams = _get_previous_tokens(tokens, offsets) << _TOKEN_BITS | tokens
            order = sort_order([bigrams])
            bigrams = bigrams[order]
            text_ids = offsets_to_segment_ids(offsets)[order]
            toxic = batch["toxic"].to_numpy()[text_ids]
            is_first = run_start_mask(bigrams, text_ids)
            partial = _sum_counts_by_bigram(
                bigrams, 1 - toxic, toxic, is_first * (1 - toxic), is_first * toxic
            )
            yield deal(
                0, (partial[0] + (partial[0] >> _TOKEN_BITS)) % n_groups, partial
            )

    def merge_partial_counts(packets: pa.Table):
        merged = [np.zeros(0, np.int64)] * (1 + len(_COUNT_COLUMNS))
        sizes = pc.binary_length(packets["packet"]).to_numpy()
        for start, end in slice_bounds(sizes, 8 * SLICE_BYTES):
            partial = gather(packets.slice(start, end - start))[1]
            merged = list(map(np.concatenate, zip(merged, partial)))
            order = sort_order(merged[:1])
            merged = _sum_counts_by_bigram(*(column[order] for column in merged))
        columns = [*np.divmod(merged[0], 2**_TOKEN_BITS), *merged[1:]]
        yield pa.record_batch(columns, ["before", "token", *_COUNT_COLUMNS])

    n_partitions = min(n_groups, shuffle_partitions(training.rows.sparkSession))
    packets = training.rows.mapInArrow(emit_partial_counts, PACKET_SCHEMA)
    schema = ", ".join(f"{name} long" for name in ("before", "token", *_COUNT_COLUMNS))
    counts = apply_per_target(packets, n_partitions, merge_partial_counts, schema)
    totals = {name: f"nvl(sum({name}), 0)" for name in _COUNT_COLUMNS}
    return materialize(
        counts, **totals, **{f"{c}_kinds": f"count_if({c} > 0)" for c in _CLASSES}
    )


def _g_statistic(totals: dict) -> Sql:
    """Build the G statistic testing if an n-gram's rate ratio between classes exceeds `_RATE_RATIO`."""
    names = _expand_per_class("{c}_texts")
    if not all(totals[name] for name in names):
        return "0D"
    tests = []
    for target, other in (names, names[::-1]):
        share = (
            _RATE_RATIO
            * totals[target]
            / (_RATE_RATIO * totals[target] + totals[other])
        )
        terms = (
            f"IF({name} = 0, 0, {name} * ln({name} / ({expected_share}D * ({target} + {other}))))"
            for name, expected_share in ((target, share), (other, 1 - share))
        )
        tests.append(
            f"IF({target} > {share}D * ({target} + {other}), 2 * ({' + '.join(terms)}), 0)"
        )
    return f"greatest({', '.join(tests)})"


def _expand_per_class(*templates: str) -> list[Sql]:
    """Format each template once per class, substituting the class name for `{c}`."""
    return [template.format(c=name) for template in templates for name in _CLASSES]


def _discounted_count(count: Sql, totals: dict) -> Sql:
    """Build the discounted count, which is zero unless the row's n-gram is discriminative."""
    return f"IF({_g_statistic(totals)} > {_CRITICAL_G}, greatest({count} - {_DISCOUNT}D, 0), 0)"


def _estimate_model(bigrams: StagedTable, max_entries: int) -> ToxicityModel:
    """Convert counts to probability tables and collect their most frequent rows to the driver."""

    def stack_class_columns(table: pa.Table, template: str) -> np.ndarray:
        return np.array(
            [table[name].to_numpy() for name in _expand_per_class(template)]
        )

    token_table, unknown_probs = _build_token_table(bigrams)
    bigram_table = _build_bigram_table(bigrams, token_table.rows)
    # A bigram is never more frequent than its tokens, so both tokens of a common bigram are common.
    min_uses = max(
        _get_min_uses_threshold(table, max_entries)
        for table in (token_table, bigram_table)
    )
    is_common = f"(uses >= {min_uses} OR token = {_START})"
    flagged = token_table.rows.selectExpr(
        "*", f"nvl(rarest_bigram < {min_uses}, false) AS begins_rare"
    )
    common_tokens = flagged.filter(is_common).toArrow().sort_by("token")
    common_bigrams = bigram_table.rows.filter(is_common).toArrow().sort_by("gram")
    rare = None
    if (
        len(common_tokens) + len(common_bigrams)
        < token_table.count + bigram_table.count
    ):
        rare = _compute_loglik_corrections(
            *(
                table.rows.filter(f"NOT {is_common}")
                for table in (token_table, bigram_table)
            )
        )
    discard(token_table, bigram_table)

    tokens = common_tokens["token"].to_numpy()
    prev_indices, indices = (
        find(tokens, common_bigrams[name].to_numpy()) for name in ("before", "token")
    )
    return ToxicityModel(
        tokens=tokens,
        unigram=np.column_stack(
            [stack_class_columns(common_tokens, "{c}_unigram"), unknown_probs]
        ),
        rest=np.column_stack(
            [stack_class_columns(common_tokens, "{c}_rest"), np.ones(2)]
        ),
        bigrams=prev_indices << _TOKEN_BITS | indices,
        kept=stack_class_columns(common_bigrams, "{c}_kept"),
        begins_rare=np.append(common_tokens["begins_rare"].to_numpy(), True),
        rare=rare,
        neutral_gap=log(unknown_probs[1] / unknown_probs[0]),
    )


def _build_token_table(bigrams: StagedTable) -> tuple[StagedTable, list[float]]:
    """Return the token table, including `_START`, and each class's unknown-token probability."""
    totals = bigrams.measures
    sums = {name: f"sum({name})" for name in _COUNT_COLUMNS}
    continuations = {f"{name}_kinds": f"count_if({name} > 0)" for name in _CLASSES}
    start_row = bigrams.rows.sparkSession.range(1, numPartitions=1)
    start_row = start_row.selectExpr(
        f"{_START}L AS token", *(f"0L AS {name}" for name in _COUNT_COLUMNS)
    )
    counts = summarise(
        union([bigrams.rows, start_row]), ["token"], **sums, **continuations
    ).selectExpr(
        "*", *_expand_per_class(_discounted_count("{c}_kinds", totals) + " AS {c}_own")
    )
    counts = materialize(counts, **{name: f"sum({name}_own)" for name in _CLASSES})

    # The shared backoff reserves one extra count for unknown tokens.
    shared_total = (
        sum(totals[name] for name in continuations) - sum(counts.measures.values()) + 1
    )
    n_types = {name: max(totals[f"{name}_kinds"], 1) for name in _CLASSES}
    unknown_probs = {
        c: (1 - counts.measures[c] / n_types[c]) / shared_total for c in _CLASSES
    }
    shared_count = "(ordinary_kinds + toxic_kinds - ordinary_own - toxic_own)"
    contexts = summarise(
        bigrams.rows.selectExpr(
            "*", *_expand_per_class(_discounted_count("{c}", totals) + " AS {c}_kept")
        ),
        ["before"],
        rarest_bigram="min(IF(ordinary_kept + toxic_kept > 0, ordinary + toxic, NULL))",
        **{f"{c}_total": f"greatest(sum({c}), 1)" for c in _CLASSES},
        **{f"{c}_kept": f"sum({c}_kept)" for c in _CLASSES},
    )
    contexts = contexts.filter("rarest_bigram IS NOT NULL").withColumnRenamed(
        "before", "token"
    )
    token_table = counts.rows.join(contexts, "token", "left").selectExpr(
        "token",
        "ordinary + toxic AS uses",
        "rarest_bigram",
        *(
            f"{c}_own / {n_types[c]} + {unknown_probs[c]}D * {shared_count} AS {c}_unigram"
            for c in _CLASSES
        ),
        *(f"{unknown_probs[c]}D AS {c}_unknown" for c in _CLASSES),
        *_expand_per_class("nvl(1 - {c}_kept / {c}_total, 1) AS {c}_rest", "{c}_total"),
    )
    token_table = materialize(token_table)
    discard(counts)
    return token_table, list(unknown_probs.values())


def _build_bigram_table(bigrams: StagedTable, tokens_df: DataFrame) -> StagedTable:
    """Return one row per discriminative bigram with its discounted and backoff probabilities."""
    discriminative = bigrams.rows.filter(
        f"{_g_statistic(bigrams.measures)} > {_CRITICAL_G}"
    )
    contexts = tokens_df.selectExpr(
        "token AS before", *_expand_per_class("{c}_rest", "{c}_total")
    )
    unigrams = tokens_df.select("token", *_expand_per_class("{c}_unigram"))
    bigrams_df = skew_safe_join(
        skew_safe_join(discriminative, contexts, ["before"]), unigrams, ["token"]
    ).selectExpr(
        "before",
        "token",
        _ngram_key("before", "token"),
        "ordinary + toxic AS uses",
        *_expand_per_class(
            _discounted_count("{c}", bigrams.measures) + " / {c}_total AS {c}_kept"
        ),
        *_expand_per_class("{c}_rest * {c}_unigram AS {c}_backoff"),
    )
    return materialize(bigrams_df)


def _ngram_key(prev_token: Sql | int, token: Sql | int) -> Sql:
    return f"shiftleft(bigint({prev_token}), {_TOKEN_BITS}) | {token} AS gram"


def _get_min_uses_threshold(table: StagedTable, limit: int) -> int:
    """Return a threshold such that at most `limit` rows have `uses` at or above it."""
    if table.count <= limit:
        return 0
    bucketed = table.rows.selectExpr("uses", "int(4 * log2(uses + 1)) AS grade")
    buckets = summarise(
        bucketed, ["grade"], size="count(*)", most="max(uses)"
    ).collect()
    _, sizes, max_uses = np.array(sorted(buckets, reverse=True)).T
    return int(max_uses[np.cumsum(sizes) > limit][0]) + 1


def _compute_loglik_corrections(
    tokens_df: DataFrame, bigrams_df: DataFrame
) -> DataFrame:
    """Compute each `gram`'s additive log-likelihood correction for texts scored without it."""
    context_key = _ngram_key("token", _ANY_AFTER)
    unigram_key = _ngram_key(_ANY_BEFORE, "token")
    contexts = tokens_df.filter("rarest_bigram IS NOT NULL")
    corrections = [
        tokens_df.selectExpr(
            unigram_key, *_expand_per_class("ln({c}_unigram / {c}_unknown) AS {c}")
        ),
        contexts.selectExpr(context_key, *_expand_per_class("ln({c}_rest) AS {c}")),
        bigrams_df.selectExpr(
            "gram", *_expand_per_class("log1p({c}_kept / {c}_backoff) AS {c}")
        ),
    ]
    return materialize(union(corrections)).rows


def _compute_log_likelihoods(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the `text` column with `n_tokens` and the mean log-likelihood for each class."""
    other_columns = df.drop("text").columns
    scored = df.select(
        *other_columns, _score_common_ngrams(df, model).alias("fit")
    ).select(*other_columns, "fit.*")
    total = "{c}_common"
    if model.rare is not None:
        scored = materialize(
            scored.selectExpr("*", "monotonically_increasing_id() AS row")
        ).rows
        corrections = skew_safe_join(
            scored.selectExpr("row", "inline(rare)"), model.rare, ["gram"]
        )
        sums = {f"{name}_rare": f"sum(frequency * {name})" for name in _CLASSES}
        scored = scored.join(summarise(corrections, ["row"], **sums), "row", "left")
        total = "({c}_common + nvl({c}_rare, 0))"
    means = _expand_per_class(total + " / nullif(n_tokens, 0) AS {c}_loglik")
    return scored.selectExpr(*other_columns, "n_tokens", *means)


def _score_common_ngrams(df: DataFrame, model: ToxicityModel) -> Column:
    """Score `text` with the broadcast arrays and list the rare n-grams that still need a lookup."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        vars(replace(model, rare=None))
    )
    has_rare = model.rare is not None
    field_names = ["n_tokens", *_expand_per_class("{c}_common"), "rare"]

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ToxicityModel(**broadcast_model.value)
        vocab = {token: index for index, token in enumerate(model.tokens.tolist())}
        tokenize = _tokenizer(
            lambda chunk: [vocab.get(t, -t) for t in word_pieces(chunk)]
        )

        def score_slice(batch: pa.RecordBatch) -> pa.Array:
            codes, offsets = tokenize(batch["text"])
            tokens = np.where(codes < 0, len(vocab), codes)
            text_ids = offsets_to_segment_ids(offsets)
            log_probs = np.log(
                model.probabilities(_get_previous_tokens(tokens, offsets), tokens)
            )
            sums = (
                np.bincount(text_ids, row, len(batch)).astype(float)
                for row in log_probs
            )
            positions, ngrams = (
                _find_rare_ngrams(model, codes, offsets)
                if has_rare
                else (text_ids[:0], codes[:0])
            )
            columns = [
                np.diff(offsets),
                *sums,
                _count_ngrams_per_text(text_ids[positions], ngrams, len(batch)),
            ]
            return pa.StructArray.from_arrays(columns, field_names)

        for texts in batches:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(list(map(score_slice, slices)))

    return expensive_udf(score_batches, _COMMON_SCORES_SCHEMA)("text")


def _find_rare_ngrams(
    model: ToxicityModel, codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and keys of the n-grams that may be in `model.rare`.

    In `codes`, a common token is encoded as its index and any other token as its negated hash.
    """
    indices = np.where(codes < 0, len(model.tokens), codes)
    tokens = np.where(codes < 0, -codes, model.tokens.take(codes, mode="clip"))
    prev_indices = _get_previous_tokens(indices, offsets)
    prev_tokens = _get_previous_tokens(tokens, offsets)
    unigram_pos, context_pos = (
        np.flatnonzero(idx == len(model.tokens)) for idx in (indices, prev_indices)
    )
    bigram_pos = np.flatnonzero(model.begins_rare[prev_indices])
    bigram_indices = find(
        model.bigrams, prev_indices[bigram_pos] << _TOKEN_BITS | indices[bigram_pos]
    )
    bigram_pos = bigram_pos[bigram_indices == len(model.bigrams)]
    ngrams = [
        _ANY_BEFORE << _TOKEN_BITS | tokens[unigram_pos],
        prev_tokens[context_pos] << _TOKEN_BITS | _ANY_AFTER,
        prev_tokens[bigram_pos] << _TOKEN_BITS | tokens[bigram_pos],
    ]
    return np.concatenate([unigram_pos, context_pos, bigram_pos]), np.concatenate(
        ngrams
    )


def _count_ngrams_per_text(
    text_ids: np.ndarray, ngrams: np.ndarray, n_texts: int
) -> pa.Array:
    """Return each text's distinct n-grams with their frequencies."""
    order = sort_order([text_ids, ngrams])
    text_ids, ngrams = text_ids[order], ngrams[order]
    run_starts = np.flatnonzero(run_start_mask(text_ids, ngrams))
    columns = [ngrams[run_starts], np.diff(run_starts, append=len(ngrams))]
    entries = pa.StructArray.from_arrays(columns, ["gram", "frequency"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[run_starts], np.arange(n_texts + 1)), entries
    )


def _damped_log_likelihood_ratio(model: ToxicityModel) -> Sql:
    """Build the toxic-to-ordinary log-likelihood ratio, centred on neutral text and asinh-scaled."""
    log_ratio = f"toxic_loglik - ordinary_loglik - ({model.neutral_gap}D)"
    return f"asinh(nvl({log_ratio}, 0) / {_GAP_UNIT}D)"


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to (evidence, label, count) rows using Newton's method.

    A weak prior keeps the coefficients finite when the classes are perfectly separable, and favours
    the ordinary class when there is no data.
    """
    evidence, labels, counts = histogram.T
    features = np.column_stack([evidence, np.ones(len(counts))])
    prior = np.array([0.0, -1.0])
    weights = prior
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (labels - probs)) - (weights - prior)
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(np.abs(step).max(), 1)
    return float(weights[0]), float(weights[1])
