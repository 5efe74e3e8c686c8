"""Predictive models that help prepare change sets."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.dates import day_literal
from kerbline.functions.lists import attribute_value, distinct_values
from kerbline.functions.sql import Sql, let, literals, matches
from kerbline.object_types import MATERIAL, MATERIALS, RETAINING_EDGE
from kerbline.operators import risk
from kerbline.operators.attributes import DECIMAL_PATTERN
from kerbline.operators.naive_bayes import classify
from kerbline.operators.outcomes import get_validation_verdicts
from kerbline.operators.versions import get_current_rows
from kerbline.scratch import stage
from kerbline.sinks.outputs import JobOutput
from kerbline.sources.tables import read_table, read_tables

# Hold out one in every N labelled objects as a test set to measure accuracy.
_HOLDOUT_MODULUS = 5


def rejection_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = "2025-09-01",
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the rejection probability of each submission on or after the `cutoff` date (UTC).

    The model is trained on the validation results of earlier submissions and saved to `model`;
    pass that directory as `model_dir` to score without retraining. `quality` reports how well the
    scores rank the labelled submissions.
    """
    submissions, responses = read_tables(
        spark, data_dir, "submissions", "submit_responses"
    )
    output = JobOutput(
        out_dir,
        "rejection_risk_model",
        [submissions, responses],
        cutoff=cutoff,
        model=model_dir,
    )
    verdicts = get_validation_verdicts(responses)
    labels = verdicts.selectExpr("request_id", "reason IS NOT NULL AS rejected")
    before_cutoff = (
        f"unix_seconds(submitted_at) < 86400L * unix_date({day_literal(cutoff)})"
    )

    def build_examples(period_filter: Sql, join_type: str) -> DataFrame:
        features = risk.extract_risk_features(
            submissions.filter(period_filter), "request_id"
        )
        return features.join(labels, "request_id", join_type)

    if not model_dir and (
        trained_model := risk.train(build_examples(before_cutoff, "inner"))
    ):
        output.publish("model", trained_model.save)
        model_dir = output.path("model")
    model = LogisticRegressionModel.load(model_dir) if model_dir else None
    scores = output.table(
        "scores", risk.score(model, build_examples(f"NOT {before_cutoff}", "left"))
    )
    output.publish("quality", lambda _: risk.quality(scores))
    return scores


def _bucketize_numeric_attributes(leave_out: int) -> Sql:
    """Bucketize an object's numeric attributes into categorical features.

    Years use eight-year buckets; other values use logarithmic buckets with base 4/3.
    """
    bucket = f"""CASE
        WHEN {matches("_text", "(19|20)[0-9]{2}")} THEN concat('year ', int(_text) div 8)
        WHEN {matches("_text", DECIMAL_PATTERN)} THEN string(floor(log(4 / 3, double(_text)))) END"""
    ids = f"array_remove({distinct_values('egenskaper.id')}, {leave_out})"
    value = let("_text", attribute_value("_id"), bucket)
    features = (
        f"transform({ids}, _id -> struct(string(_id) AS feature, {value} AS value))"
    )
    return f"filter({features}, _feature -> _feature.value IS NOT NULL)"


def material_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each retaining edge's material from its other numeric attributes.

    The role is 'fill' if the material is missing, 'test' if the id is divisible by five, and
    'train' otherwise. Writes the `suggestions` table with a report of the test set accuracy.
    """
    objects = read_table(spark, data_dir, "road_objects")
    output = JobOutput(out_dir, "material_imputation", [objects])
    raw_material = attribute_value(MATERIAL)
    retaining_edges = get_current_rows(
        objects,
        where=f"type_id = {RETAINING_EDGE}",
        material=f"IF({raw_material} IN ({literals(MATERIALS)}), {raw_material}, NULL)",
        features=_bucketize_numeric_attributes(leave_out=MATERIAL),
    )
    role = f"""CASE WHEN material IS NULL THEN 'fill'
                    WHEN object_id % {_HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    examples = stage(
        retaining_edges.selectExpr(
            "object_id", f"{role} AS role", "material", "features"
        )
    ).rows
    labelled = examples.selectExpr("*", "IF(role = 'train', material, NULL) AS label")
    suggestions = examples.drop("features").join(
        classify(labelled, "object_id", MATERIALS), "object_id", "left"
    )
    return output.table(
        "suggestions",
        suggestions,
        test_rows="count_if(role = 'test')",
        accuracy="avg(IF(role = 'test', double(predicted = material), NULL))",
    )
