"""Tests for approximate aggregates against exact results and for models on held-out variants."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from locuslake.plans import key_checks, key_checks_sql, models, predictors
from locuslake.plans.clinical_sql import PATHOGENICITY_LABELS
from locuslake.sources.landing_sql import (
    HAS_COMPLETE_KEY,
    VARIANT_KEY_SQL,
    PREDICTOR_ROWS,
)
from locuslake.sources.views import PREDICTOR_SCORES
from tests.helpers import assert_rows, collect_sorted_rows, run_sql

VARIANT_FEATURES_SQL = f"""
    SELECT {VARIANT_KEY_SQL}, start % 5 = 0 AS held_out, min(label) AS label,
        {", ".join(f"max({name}) AS {name}" for name in PREDICTOR_SCORES)}
    FROM {PREDICTOR_ROWS} LEFT JOIN ({PATHOGENICITY_LABELS}) USING ({VARIANT_KEY_SQL})
    WHERE {HAS_COMPLETE_KEY} GROUP BY {VARIANT_KEY_SQL}"""


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


def check_and_join_features(result_df, folder, *target_cols):
    """Check the key, split and target columns against SQL, then join the result to the features."""
    columns = [*VARIANT_KEY_SQL.split(", "), "held_out", *target_cols]
    expected = run_sql(folder, VARIANT_FEATURES_SQL)
    assert_rows(result_df.select(columns), expected.select(*columns).fetchall())
    return expected.df().merge(result_df.drop(*target_cols).toPandas(), validate="1:1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.fillna(-np.inf).rank()[labels == 1]
    positives = (labels == 1).sum()
    return (
        (ranks.sum() - positives * (positives + 1) / 2)
        / positives
        / (labels == 0).sum()
    )


def test_approx_distinct_variants_within_tolerance(spark, any_folder):
    exact_rows = run_sql(any_folder, key_checks_sql.EXACT_DISTINCT_VARIANTS).fetchall()
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    actual = collect_sorted_rows(key_checks.approx_distinct_variants(spark, any_folder))
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    for source, chromosome, row_count, estimate in actual:
        expected_row_count, distinct_count = exact_counts[source, chromosome]
        assert row_count == expected_row_count
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 3)


def test_approx_quantiles_within_tolerance(spark, any_folder):
    scores = run_sql(any_folder, f"SELECT * FROM {PREDICTOR_ROWS}").df()
    actual = collect_sorted_rows(predictors.approx_score_quantiles(spark, any_folder))
    assert len(actual) == len(PREDICTOR_SCORES) * len(predictors.PERCENTS)
    for name, percentile, count, estimate in actual:
        values = np.sort(scores[name].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_classifier_auc_at_least_matches_best_single_score(spark, folder):
    variants = check_and_join_features(
        models.pathogenicity_classifier(spark, folder), folder, "label"
    )
    assert variants.probability.between(0, 1).all()
    test = variants[variants.held_out & variants.label.notna()]
    baseline_auc = max(
        area_under_curve(test[name], test.label) for name in PREDICTOR_SCORES
    )
    assert area_under_curve(test.probability, test.label) >= baseline_auc


@pytest.mark.parametrize(
    "labels",
    [(0, 0, 1, 0, 1, 1), (0,) * 6, (1,) * 6],
    ids=["mixed", "benign", "pathogenic"],
)
def test_classifier_works_after_session_uses_observation(spark, monkeypatch, labels):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}

    original_fit = LogisticRegression.fit
    expected = {}

    def fit_and_predict(estimator, train_df):
        model = original_fit(estimator, train_df)
        for row in train_df.collect():
            expected[row.x] = model.predictProbability(row.features)[1]
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_predict)
    scores = [(0.1, 9.0), (0.2, None), (0.4, 6.0), (None, 5.0), (0.8, 4.0), (0.9, 1.0)]
    rows = [(*pair, label, False) for pair, label in zip(scores, labels)]
    rows += [(*scores[0], 0, True), (*scores[-1], 1, True), (*scores[2], None, False)]
    variants_df = spark.createDataFrame(
        rows, "x double, y double, label int, held_out boolean"
    )

    result = models.classify(variants_df.coalesce(1), ["x", "y"])
    actual = [row.probability for row in result.rows.collect()]
    assert actual == pytest.approx([expected[x] for x, *_ in rows], abs=1e-12)
    assert result.held_out_metric == (1.0 if len(set(labels)) == 2 else 0.5)


def test_imputation_mse_does_not_exceed_univariate_baselines(spark, folder):
    variants = check_and_join_features(
        models.score_imputation(spark, folder), folder, "revel_score"
    )
    assert variants.predicted.between(0, 1).all()
    assert variants.filled_score.equals(variants.revel_score.fillna(variants.predicted))
    labeled = variants.dropna(subset="revel_score")
    train = labeled[~labeled.held_out]
    test = labeled[labeled.held_out]

    def compute_baseline_mse(feature):
        mean = train[feature].mean()
        coeffs = np.polyfit(train[feature].fillna(mean), train.revel_score, 1)
        return (
            (np.polyval(coeffs, test[feature].fillna(mean)) - test.revel_score) ** 2
        ).mean()

    mse = ((test.predicted - test.revel_score) ** 2).mean()
    assert mse <= min(map(compute_baseline_mse, PREDICTOR_SCORES[1:]))


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: models.classify(df, ["x", "gap"]),
        lambda df: models.regress(df, "label", ["x", "gap"]),
    ],
    ids=["classify", "regress"],
)
class TestModelEdgeCases:
    @staticmethod
    def outputs(spark, fit, rows):
        schema = "id int, x double, label int, held_out boolean"
        df = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
        scored_df = fit(df.selectExpr("*", "double(NULL) AS gap").coalesce(1)).rows
        return [row[-1] for row in scored_df.orderBy("id").collect()]

    def test_held_out_labels_do_not_leak_into_training(self, spark, fit):
        training = [(n / 10, int(n % 7 < n / 3), False) for n in range(20)]
        predictions = [
            self.outputs(
                spark, fit, [*training, (1e308, label, True), (None, 1 - label, True)]
            )
            for label in (0, 1)
        ]
        assert predictions[0] == predictions[1]
        assert all(0 <= value <= 1 for value in predictions[0])

    @pytest.mark.parametrize(
        "training", [[], [(0.5, 1, False)], [(0.5, 0, False), (0.7, 0, False)]]
    )
    def test_predicts_with_insufficient_training_data(self, spark, fit, training):
        predictions = self.outputs(
            spark, fit, [*training, (None, None, False), (0.1, 1, True)]
        )
        assert all(0 <= value <= 1 for value in predictions)
