"""A naive Bayes classifier over sparse categorical features.

Training is a single aggregation to integer counts. The model is therefore independent of how the
rows are partitioned, and a missing feature contributes nothing to an example's score.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbline.functions.sql import literal, literals
from kerbline.operators.frames import summarise
from kerbline.operators.skew import skew_safe_join

# Constant feature added to every example; its counts give the class priors.
_PRIOR_FEATURE = "named_struct('feature', '', 'value', '')"


def classify(examples: DataFrame, key: str, classes: Sequence[str]) -> DataFrame:
    """Train on the examples that have a `label`, and return `key`, `predicted` and `confidence`.

    `features` is an array of `struct<feature, value>` with string fields. Only classes seen in
    training are predicted; the result is empty if there are no training examples.
    """
    observations = examples.selectExpr(
        key, "label", f"inline(array_append(features, {_PRIOR_FEATURE}))"
    )
    class_indices = range(len(classes))
    counts = summarise(
        observations.filter("label IS NOT NULL"),
        ["feature", "value"],
        **{f"n{i}": f"count_if(label = {literal(classes[i])})" for i in class_indices},
    )
    totals = summarise(
        counts,
        ["feature"],
        n_values="count(*)",
        **{f"all{i}": f"sum(n{i})" for i in class_indices},
    )
    # Apply Laplace smoothing to the likelihoods. Log weights are cast to decimal so that their
    # sum is exact and doesn't depend on row order.
    weights = skew_safe_join(counts, totals, ["feature"]).selectExpr(
        "feature",
        "value",
        *(
            f"CAST(IF(feature = '', IF(n{i} > 0, ln(n{i}), -1e6),"
            f" ln((n{i} + 1) / (all{i} + n_values))) AS DECIMAL(18, 10)) AS weight{i}"
            for i in class_indices
        ),
    )
    scores = summarise(
        skew_safe_join(observations, weights, ["feature", "value"]),
        [key],
        scores="array("
        + ", ".join(f"double(sum(weight{i}))" for i in class_indices)
        + ")",
    )
    max_score = "array_max(scores)"
    return scores.selectExpr(
        key,
        f"element_at(array({literals(classes)}), int(array_position(scores, {max_score}))) AS predicted",
        f"1 / aggregate(scores, 0D, (odds, score) -> odds + exp(score - {max_score})) AS confidence",
    )
