"""Tests comparing approximate aggregates with exact results and models with held-out labels."""

import json
from bisect import bisect_left, bisect_right

import pytest

from kerbline.jobs import with_shared_definitions
from kerbline.plans import models, profiles
from tests.builders import timestamp_at, make_delivery, load_report
from tests.comparison import run_sql


@pytest.fixture(params=["sample", "unruly"])
def data_dir(request, data_root, unruly_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else unruly_dir


def exact_results(query: str, data_dir: str) -> dict:
    table = run_sql(with_shared_definitions(query), data_dir)
    rows = (tuple(row.values()) for row in table.to_pylist())
    return {row[:2]: row[2:] for row in rows}


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = exact_results(
        """SELECT fylke, month, count(DISTINCT row_id), count(DISTINCT id)
        FROM (SELECT *, unnest(lokasjon.fylker) AS fylke,
                     date_trunc('month', make_timestamp(epoch_us(fetched_at)))::DATE AS month
              FROM road_objects)
        WHERE fylke IS NOT NULL GROUP BY GROUPING SETS ((fylke, month), fylke, month)""",
        data_dir,
    )
    rows = profiles.approx_objects_per_area(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        n_rows, n_objects = expected[row.fylke, row.month]
        assert row[2:] == (n_rows, pytest.approx(n_objects, rel=0.03, abs=1))


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    expected = exact_results(
        r"""-- uses: current_rows, listed_attributes, delivered_attributes
        SELECT type_id, attribute_id, list_sort(list(TRY_CAST(value AS DOUBLE)))
        FROM current_rows
        JOIN listed_attributes USING (type_id)
        JOIN delivered_attributes USING (row_id, attribute_id)
        WHERE datatype IN ('Heltall', 'Flyttall') AND regexp_full_match(value, '-?\d+(\.\d+)?')
        GROUP BY ALL""",
        data_dir,
    )
    rows = profiles.approx_attribute_quantiles(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        (values,) = expected[row[:2]]
        assert row[2:5] == (len(values), values[0], values[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= len(values) / 100 + 1
            )


def test_risk_model_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, data_root, out
):
    data_dir = str(data_root / "sf0.1")
    scores = sorted(models.rejection_risk_model(spark, data_dir, str(out)).collect())
    positives, negatives = (
        [row.risk for row in scores if row.rejected is label] for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert auc >= 0.78
    assert load_report(out / "quality")["area_under_roc"] == pytest.approx(auc)
    for options in ({"model_dir": f"{out}/model"}, {}):
        assert (
            sorted(models.rejection_risk_model(spark, data_dir, **options).collect())
            == scores
        )


@pytest.mark.parametrize(
    ("earlier", "rate"),
    [
        ([], 0.5),
        (["AVVIST"], 1),
        (["UTFØRT"], 0),
        (["UTFØRT", "AVVIST", "AVVIST"], 2 / 3),
    ],
)
def test_risk_without_features_equals_historical_rate_regardless_of_label(
    spark, tables, earlier, rate
):
    verdicts = [*earlier, "UTFØRT", "AVVIST", None]
    response_fields = {"stage": "validate", "status": 200}
    days = [0] * len(earlier) + [62] * 3
    data_dir = tables(
        submissions=[
            {"request_id": str(n), "submitted_at": timestamp_at(1440 * day)}
            for n, day in enumerate(days)
        ],
        submit_responses=[
            {
                "request_id": str(n),
                **response_fields,
                "body": json.dumps({"fremdrift": verdict}),
            }
            for n, verdict in enumerate(verdicts)
            if verdict
        ],
    )
    scores = sorted(models.rejection_risk_model(spark, data_dir).collect())
    assert [row.rejected for row in scores] == [False, True, None]
    (risk,) = {row.risk for row in scores}
    assert risk == pytest.approx(rate, abs=0.01)


def test_material_imputation_meets_holdout_accuracy_and_is_deterministic(
    spark, data_root, out, configure
):
    data_dir = str(data_root / "sf0.1")
    rows = sorted(models.material_imputation(spark, data_dir, str(out)).collect())
    correct = [row.predicted == row.material for row in rows if row.role == "test"]
    assert len(correct) >= 100 and sum(correct) / len(correct) >= 0.75
    assert load_report(out / "suggestions")["accuracy"] == pytest.approx(
        sum(correct) / len(correct)
    )
    assert all(0.25 <= row.confidence <= 1 for row in rows)
    configure({"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False})
    assert sorted(models.material_imputation(spark, data_dir).collect()) == rows


def test_material_imputation_predicts_only_training_labels(spark, tables):
    def make_edge_object(object_id: int, material: str | None, height: str) -> dict:
        attributes = [{"id": 48701, "verdi": material}, {"id": 48702, "verdi": height}]
        return make_delivery(object_id, object_id, egenskaper=attributes)

    data_dir = tables(
        road_objects=[
            make_edge_object(5, "Stål", "4"),
            make_edge_object(6, "Tre ", "-1"),
            make_delivery(7, 7),
        ]
    )
    untrained = sorted(models.material_imputation(spark, data_dir).collect())
    assert [row[1:3] for row in untrained] == [
        ("test", "Stål"),
        ("fill", None),
        ("fill", None),
    ]
    assert {row[3:] for row in untrained} == {(None, None)}
    tables(road_objects=[make_edge_object(8, "Tre", "9" * 400)])
    trained = models.material_imputation(spark, data_dir).collect()
    assert [row[3:] for row in trained] == [("Tre", 1.0)] * 4
