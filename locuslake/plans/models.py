"""Models that combine the predictor scores, trained with Spark ML on all eligible variants.

Every fifth position is held out for evaluation. To prevent data leakage, those variants are
excluded from both training and feature statistics such as medians.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locuslake.functions.genomic import VARIANT_KEY
from locuslake.plans.clinical import pathogenicity_labels
from locuslake.plans.predictors import max_scores_per_variant
from locuslake.runtime.workspace import materialize
from locuslake.sources import views

logger = logging.getLogger(__name__)

HOLDOUT_EXPR = "start % 5 = 0 AS held_out"
IMPUTED_SCORE = "revel_score"

# Ridge penalty strength in equivalent training rows, so regularization weakens as the data grows.
PRIOR_ROWS = 2.0
# Fallback prediction when there are no training rows.
UNINFORMATIVE_PRIOR = 0.5


@dataclass(frozen=True)
class ScoringResult:
    """Scored variants and the model's holdout metric, if it can be computed."""

    rows: DataFrame
    held_out_metric: float | None


def _with_features(
    variants: DataFrame, train_filter: str, scores: Sequence[str], curved: bool = False
) -> tuple[DataFrame, int]:
    """Add the ``features`` vector and count the rows that match ``train_filter``.

    Each score is clipped to its 0.1st-99.9th percentile range in the training set, centered on the
    training median and scaled by that range. Missing scores are imputed with the median and flagged
    by an indicator feature. ``curved`` adds quadratic and interaction terms.
    """
    quantile_exprs = (
        F.expr(f"percentile_approx({name}, array(0.001, 0.5, 0.999), 2000)")
        for name in scores
    )
    train_count, *quantiles = (
        variants.filter(train_filter).agg(F.count("*"), *quantile_exprs).first()
    )

    scaled = []
    for name, score_quantiles in zip(scores, quantiles):
        low, median, high = score_quantiles or (0.0, 0.0, 0.0)
        clipped = f"least(greatest(coalesce({name}, {median}D), {low}D), {high}D)"
        scaled.append(f"({clipped} - {median}D) / {high - low or 1.0}D")
    terms = [*scaled, *(f"double({name} IS NULL)" for name in scores)]
    if curved:
        terms += [f"({a}) * ({b})" for a, b in combinations_with_replacement(scaled, 2)]
    features = array_to_vector(F.expr(f"array({', '.join(terms)})"))
    return variants.withColumn("features", features), train_count


def _probability(model: LogisticRegressionModel) -> Column:
    """Compute the probability of label 1 from ``features`` and the model's coefficients.

    Avoids ``model.transform``, which would serialize the training summary and its session into the
    tasks. Spark can't serialize a session once any of its jobs has used an ``Observation``.
    """
    features = vector_to_array("features")
    terms = (
        features[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-(sum(terms) + model.intercept)))


def classify(variants: DataFrame, scores: Sequence[str]) -> ScoringResult:
    """Fit a logistic regression on ``label`` and add ``probability``; the metric is ROC AUC."""
    train_filter = "label IS NOT NULL AND NOT held_out"
    featurized, train_count = _with_features(variants, train_filter, scores)
    if not train_count:
        return ScoringResult(
            variants.withColumn("probability", F.lit(UNINFORMATIVE_PRIOR)), None
        )

    estimator = LogisticRegression(
        family="binomial", regParam=PRIOR_ROWS / train_count, tol=1e-4
    )
    model = estimator.fit(featurized.filter(train_filter))
    rows = featurized.select(
        *variants.columns, _probability(model).alias("probability")
    )

    held_out = rows.filter("label IS NOT NULL AND held_out")
    if not held_out.agg(F.expr("min(label) < max(label)")).first()[0]:
        return ScoringResult(rows, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return ScoringResult(rows, evaluator.evaluate(held_out))


def regress(variants: DataFrame, target: str, scores: Sequence[str]) -> ScoringResult:
    """Add ``predicted`` by ridge regression on ``target``, clipped to [0, 1], and report RMSE."""
    train_filter = f"{target} IS NOT NULL AND NOT held_out"
    featurized, train_count = _with_features(
        variants, train_filter, scores, curved=True
    )
    if not train_count:
        return ScoringResult(
            variants.withColumn("predicted", F.lit(UNINFORMATIVE_PRIOR)), None
        )

    penalty = PRIOR_ROWS / train_count
    estimator = LinearRegression(labelCol=target, solver="normal", regParam=penalty)
    predictions = estimator.fit(featurized.filter(train_filter)).transform(featurized)
    clipped = F.expr("least(greatest(prediction, 0D), 1D) AS predicted")
    rows = predictions.select(*variants.columns, clipped)
    rmse = rows.filter("held_out").agg(
        F.expr(f"sqrt(avg(pow(predicted - {target}, 2)))")
    )
    return ScoringResult(rows, rmse.first()[0])


def pathogenicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each variant's pathogenicity probability, training on clinical assertions."""
    scores = max_scores_per_variant(
        views.read_predictor_rows(spark, folder), views.PREDICTOR_SCORES
    )
    labels = pathogenicity_labels(views.clinical_records(spark, folder))
    labeled = scores.join(labels, list(VARIANT_KEY), "left")
    result = classify(
        materialize(labeled.selectExpr("*", HOLDOUT_EXPR)), views.PREDICTOR_SCORES
    )
    logger.info("held-out area under the ROC curve: %s", result.held_out_metric)
    return result.rows.select(*VARIANT_KEY, "label", "held_out", "probability")


def score_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict REVEL from the other scores and impute its missing values."""
    scores = max_scores_per_variant(
        views.read_predictor_rows(spark, folder), views.PREDICTOR_SCORES
    )
    feature_names = [name for name in views.PREDICTOR_SCORES if name != IMPUTED_SCORE]
    result = regress(
        materialize(scores.selectExpr("*", HOLDOUT_EXPR)), IMPUTED_SCORE, feature_names
    )
    logger.info("held-out root mean squared error: %s", result.held_out_metric)
    filled_score = F.coalesce(IMPUTED_SCORE, "predicted").alias("filled_score")
    return result.rows.select(
        *VARIANT_KEY, IMPUTED_SCORE, "held_out", "predicted", filled_score
    )
