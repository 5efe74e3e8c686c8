"""Collocation mining: find phrases whose parts rarely occur apart, scored by Dice's coefficient."""

from pyspark.sql import DataFrame

from kerbline.functions.sql import Sql
from kerbline.llm.frames import materialize
from kerbline.llm.phrase_graph import (
    PhraseGraph,
    first_words,
    last_words,
    build_phrase_graph,
)
from kerbline.operators.frames import summarise, union
from kerbline.operators.skew import skew_safe_join

SCORE_SCALE = 1_000_000

_RANK_ORDER = "score DESC, a DESC, phrase"
_BUCKETS_PER_TASK = 32


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` collocations per `lang` in the documents' `text`; see `rank_collocations`.

    Phrases have 2 to `max_words` words, occur at least `min_count` times including overlaps, and
    never cross punctuation or line breaks (see `build_phrase_graph`). A null language is treated
    as `und`, and null or empty texts contribute nothing. Very long texts are counted in full, a
    bounded number of words at a time, and rows are not deduplicated. Other columns are ignored,
    and empty input produces no rows.
    """
    return rank_collocations(
        build_phrase_graph(docs_df, max_words, min_count), nested_percent, top
    )


def rank_collocations(
    graph: PhraseGraph, nested_percent: int = 80, top: int = 2000
) -> DataFrame:
    """Rank phrases by Dice score and return the `top` per language.

    The output columns are `lang`, `rank` (1-based), `phrase`, `a`, `l`, `r`, `n` and `score`. `a`
    is the phrase count and `n` the total word count of its language. Each split of a phrase into
    two parts with counts `l` and `r` scores 2a / (l + r) in millionths, rounded down exactly. The
    lowest-scoring split is used, the first one on a tie.

    A phrase is dropped if a longer frequent phrase contains it and accounts for at least
    `nested_percent` percent of its occurrences. Ranking ties are broken by descending count, then
    by UTF-8 byte order.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    counts = materialize(graph.counts())
    scored_df = _score_candidates(
        _drop_nested_phrases(counts.rows, graph.order, nested_percent), counts.rows
    )
    # Phrases may be skewed toward one language, so take the top N over progressively fewer buckets.
    n_buckets = counts.count // top
    while (n_buckets := n_buckets // _BUCKETS_PER_TASK) > 1:
        scored_df = _top_n_per_group(
            scored_df, f"lang, pmod(xxhash64(phrase), {n_buckets})", top
        ).drop("rank")
    top_df = _top_n_per_group(scored_df, "lang", top)
    totals_df = counts.rows.filter("n_words = 0").selectExpr("lang", "f AS n")
    return top_df.join(totals_df, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _top_n_per_group(df: DataFrame, partition_by: Sql, top: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {_RANK_ORDER}) AS rank"
    ranked_df = df.selectExpr("*", rank_expr).filter(f"rank <= {top}")
    return ranked_df.withColumn("rank", ranked_df["rank"].cast("long"))


def _to_decimal(count: Sql) -> Sql:
    return f"CAST({count} AS DECIMAL(20))"


def _drop_nested_phrases(
    counts_df: DataFrame, order: int, nested_percent: int
) -> DataFrame:
    """Return the candidate phrases not subsumed by a longer phrase, with their count as `a`."""
    candidates_df = counts_df.filter(
        f"n_words >= 2 AND NOT (is_inner AND {nested_percent} <= 100)"
    )
    span_structs = ", ".join(
        f"struct({end} AS end, {size} AS size)"
        for end in range(2, order + 1)
        for size in range(2, end + 1)
    )
    spans_df = candidates_df.selectExpr("*", f"inline(array({span_structs}))")
    subphrases_df = spans_df.filter("end <= n_words AND size < n_words").selectExpr(
        "lang",
        f"substring_index({first_words('end')}, ' ', -size) AS phrase",
        "f AS longer",
    )
    merged_df = summarise(
        union([candidates_df, subphrases_df]),
        ["lang", "phrase"],
        n_words="max(n_words)",
        a="max(f)",
        longer="max(longer)",
    )
    is_nested = (
        f"100 * {_to_decimal('longer')} >= {nested_percent} * {_to_decimal('a')}"
    )
    return merged_df.filter(f"a IS NOT NULL AND ({is_nested}) IS NOT TRUE").drop(
        "longer"
    )


def dice_score(phrase_count: Sql, left_count: Sql, right_count: Sql) -> Sql:
    """Return SQL for Dice's coefficient in millionths, rounded down; exact for 64-bit counts."""
    return f"({2 * SCORE_SCALE} * {_to_decimal(phrase_count)}) DIV ({_to_decimal(left_count)} + {right_count})"


def _score_candidates(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    splits_df = candidates_df.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    parts_expr = f"array({first_words('k')}, {last_words('n_words - k')})"
    parts_df = splits_df.selectExpr("*", f"posexplode({parts_expr}) AS (side, part)")
    joined_df = skew_safe_join(
        parts_df, counts_df.selectExpr("lang", "phrase AS part", "f"), ["lang", "part"]
    )
    part_counts_expr = "sort_array(collect_list(struct(k, side, f))).f"
    grouped_df = summarise(joined_df, ["lang", "phrase", "a"], f=part_counts_expr)
    score_expr = dice_score("a", "f[at]", "f[at + 1]")
    split_expr = f"struct({score_expr} AS score, at, f[at] AS l, f[at + 1] AS r)"
    min_split_expr = (
        f"array_min(transform(sequence(0, size(f) - 2, 2), at -> {split_expr})) AS cut"
    )
    scored_df = grouped_df.selectExpr("lang", "phrase", "a", min_split_expr)
    return scored_df.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
