"""Predict whether a customer who bought one promoted product buys the other on the same day."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, log1p, size, struct

from pairday.functions.days import SECONDS_PER_HOUR, day_end, seconds_between
from pairday.operators.pairs import (
    CUSTOMER_DAY,
    SKU_FLAG_COLUMNS,
    has_both_skus,
    with_sku_flags,
)
from pairday.schemas import ARCHIVE_ORDER
from pairday.settings import STANDARD_PROMOTION, Promotion
from pairday.storage import materialize

log = logging.getLogger(__name__)

_FEATURES = [
    "has_a",
    "status",
    "delivery",
    "log_skus",
    "log_hours_left",
    "log_completed_before",
    "log_missed_before",
]
_DEFAULT_PROBABILITY = 0.5


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing predictions with actual outcomes. They are None without examples."""

    examples: int
    area_under_roc: float | None
    mean_probability: float | None
    completed_share: float | None


def build_opening_order_features(
    orders: DataFrame, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Build features for each customer's first order of the day that contains a promoted SKU.

    The day is skipped if that order contains both SKUs. To avoid leakage, features use only that
    order and the customer's previous days.
    """
    delivery = col("shipping.method.description").alias("delivery")
    projected = orders.select(
        *ARCHIVE_ORDER, "customer_number", "skus", "status", delivery
    )
    log_skus = F.log(size("skus")).alias("log_skus")
    order_struct = struct(
        *ARCHIVE_ORDER, *SKU_FLAG_COLUMNS, "status", "delivery", log_skus
    )
    prior_days = (
        Window.partitionBy("customer_number")
        .orderBy("order_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hours_left = (
        seconds_between("arrived_at", day_end("order_day", promotion.zone))
        / SECONDS_PER_HOUR
    )
    return (
        with_sku_flags(projected, promotion)
        .filter(col("has_a") | col("has_b"))
        .groupBy(*CUSTOMER_DAY)
        .agg(F.min(order_struct).alias("opening"), has_both_skus().alias("completed"))
        .select(*CUSTOMER_DAY, "completed", "opening.*")
        .withColumns(
            {
                "log_hours_left": log1p(hours_left),
                "log_completed_before": log1p(count_if("completed").over(prior_days)),
                "log_missed_before": log1p(
                    count_if(~col("completed")).over(prior_days)
                ),
            }
        )
        .filter(col("has_a") != col("has_b"))
    )


def fit_completion(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, using feature hashing to handle unseen and missing categories."""
    stages = [
        FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096),
        LogisticRegression(regParam=0.01, tol=1e-4),
    ]
    labelled = examples.withColumn("label", col("completed").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add the completion ``probability`` predicted by the saved model for each example."""
    predictions = PipelineModel.load(model_path).transform(examples)
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    """Compute ROC AUC and calibration metrics for ``predictions``."""
    labelled = predictions.select(
        "probability", col("completed").cast("double").alias("label")
    )
    count, predicted_rate, actual_rate = labelled.agg(
        F.count("*"), avg("probability"), avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return EvaluationMetrics(
        count,
        evaluator.evaluate(labelled) if count else None,
        predicted_rate,
        actual_rate,
    )


def predict_completions(
    orders: DataFrame,
    cutoff: date,
    model_path: str,
    promotion: Promotion = STANDARD_PROMOTION,
) -> tuple[DataFrame, EvaluationMetrics]:
    """Train on the days before ``cutoff``, save the model, and score the remaining days.

    If there is no training data, no model is saved and every probability defaults to 0.5.
    """
    examples = materialize(build_opening_order_features(orders, promotion))
    before_cutoff = col("order_day") < cutoff
    train_df = examples.filter(before_cutoff)
    test_df = examples.filter(~before_cutoff)
    if train_df.isEmpty():
        log.warning("no examples before %s to learn from", cutoff)
        predictions = test_df.withColumn("probability", lit(_DEFAULT_PROBABILITY))
    else:
        fit_completion(train_df).save(model_path)
        predictions = score(test_df, model_path)
    metrics = evaluate_predictions(predictions)
    log.info("pair completion from %s on: %s", cutoff, metrics)
    return (
        predictions.select("message_id", "customer_number", "completed", "probability"),
        metrics,
    )
