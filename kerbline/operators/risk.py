"""Logistic regression model that predicts whether the registry will reject a submission."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from kerbline.functions.sql import alias_columns
from kerbline.operations import LIFECYCLE_OPERATIONS, OPERATIONS, YES
from kerbline.operators.frames import summarise
from kerbline.operators.outcomes import ENVIRONMENT
from kerbline.scratch import stage
from kerbline.sources.documents import parse_documents

# Feature hashing keeps the model size fixed for any number of clients and catalogue versions.
_NUM_HASHED_FEATURES = 8192
_REGULARISATION = 1e-3
# Round scores so they don't depend on the order in which floating-point partial sums are merged.
_SCORE_DIGITS = 5

_ENTRY_LISTS = {op: f"content.{op.key}.vegobjekter" for op in OPERATIONS}
_ALL_ENTRIES = f"flatten(array_compact(array({', '.join(_ENTRY_LISTS.values())})))"
FEATURES = {
    "client": "coalesce(client, '')",
    "client_family": "coalesce(substring_index(client, '-', 1), '')",
    "environment": ENVIRONMENT,
    "readable": "content IS NOT NULL",
    "catalogue_version": "coalesce(content.datakatalogversjon, '')",
    "size_class": f"rint(2 * log2(1 + size({_ALL_ENTRIES})))",
    "incomplete_entry": f"exists({_ALL_ENTRIES}, e -> e.objektId IS NULL OR e.versjon IS NULL)",
    "cascades": " OR ".join(
        f"array_contains({_ENTRY_LISTS[op]}.{op.cascade_key}, '{YES}') <=> true"
        for op in LIFECYCLE_OPERATIONS
    ),
    **{f"has_{op.key}": f"double(content.{op.key} IS NOT NULL)" for op in OPERATIONS},
}


def extract_risk_features(
    submissions_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols` and the `FEATURES`, computed only from each submission's row."""
    return parse_documents(submissions_df).selectExpr(
        *passthrough_cols, *alias_columns(FEATURES)
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=[*FEATURES], outputCol="features"
    )
    return hasher.transform(df)


def train(training_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit the model on the features and the `rejected` label; return None if the input is empty.

    Identical examples are first aggregated into weighted rows, so the table read by each solver
    iteration barely grows with the number of submissions.
    """
    labelled_df = training_df.selectExpr(*FEATURES, "double(rejected) AS label")
    weighted_examples = stage(
        summarise(labelled_df, labelled_df.columns, weight="double(count(*))")
    )
    if not weighted_examples.count:
        return None
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=_REGULARISATION, tol=1e-4
    )
    return estimator.fit(_hash_features(weighted_examples.rows))


def score(model: LogisticRegressionModel | None, features_df: DataFrame) -> DataFrame:
    """Replace the feature columns with the predicted `risk`, which is 0.5 if there is no model.

    Pass a model that was saved and reloaded: one returned directly by `train` still references
    its SparkSession and can't be serialised for tasks.
    """
    passthrough_cols = [name for name in features_df.columns if name not in FEATURES]
    if model is None:
        return features_df.selectExpr(*passthrough_cols, "0.5D AS risk")
    predictions_df = model.transform(_hash_features(features_df)).withColumn(
        "chances", vector_to_array("probability")
    )
    return predictions_df.selectExpr(
        *passthrough_cols, f"round(chances[1], {_SCORE_DIGITS}) AS risk"
    )


def quality(scored_df: DataFrame) -> dict:
    """Compute the area under the ROC curve and the Brier score over the labelled rows."""
    # Rounded scores have at most 100,001 distinct values, which bounds the collect to the driver.
    histogram = summarise(
        scored_df.filter("rejected IS NOT NULL"),
        ["risk"],
        bad="count_if(rejected)",
        good="count_if(NOT rejected)",
    ).collect()
    total_positives = total_negatives = concordant_pairs = squared_error = 0
    for risk, positives, negatives in sorted(histogram):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        squared_error += positives * (1 - risk) ** 2 + negatives * risk**2
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return {
        "labelled": total_positives + total_negatives,
        "rejected": total_positives,
        "area_under_roc": (
            concordant_pairs / (total_positives * total_negatives)
            if total_positives and total_negatives
            else None
        ),
        "brier_score": (
            squared_error / (total_positives + total_negatives) if histogram else None
        ),
    }
