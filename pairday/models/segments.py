"""Customer segmentation by activity, spend and interest in the promoted products."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, zeroifnull

from pairday.models.clustering import fit_best_kmeans
from pairday.operators.pairs import CUSTOMER_DAY, with_sku_flags
from pairday.schemas import ARCHIVE_ORDER
from pairday.settings import STANDARD_PROMOTION, Promotion
from pairday.storage import materialize

_FEATURES = ["log_orders", "log_spend", "idle_days", "promo_share"]
_LOG_FEATURES_SQL = """
    SELECT *, log1p(orders) AS log_orders, log1p(greatest(spend, 0)) AS log_spend FROM __THIS__
"""


def build_customer_profiles(
    orders: DataFrame, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Compute per-customer order count, spend, recency and share of orders with a promoted SKU."""
    projected = orders.select(*ARCHIVE_ORDER, "customer_number", "skus", "totals.grand")
    flagged_orders = with_sku_flags(projected, promotion)
    has_promoted_sku = (col("has_a") | col("has_b")).cast("int").alias("promoted")
    latest_order_day = flagged_orders.agg(F.max("order_day")).scalar()
    return (
        flagged_orders.select("message_id", *CUSTOMER_DAY, "grand", has_promoted_sku)
        .distinct()
        .groupBy("customer_number")
        .agg(
            count("*").alias("orders"),
            zeroifnull(F.sum("grand")).alias("spend"),
            F.max("order_day").alias("last_day"),
            avg("promoted").alias("promo_share"),
        )
        .withColumn("idle_days", datediff(latest_order_day, "last_day"))
        .select("customer_number", "orders", "spend", "idle_days", "promo_share")
    )


def fit_segments(
    profiles: DataFrame, n_segments: int = 5, n_init: int = 2
) -> PipelineModel:
    """Standardize the profiles and keep the best of ``n_init`` k-means runs."""
    feature_pipeline = PipelineModel(
        [
            SQLTransformer(statement=_LOG_FEATURES_SQL),
            VectorAssembler(inputCols=_FEATURES, outputCol="unscaled"),
        ]
    )
    vectors = feature_pipeline.transform(profiles)
    scaler = StandardScaler(
        inputCol="unscaled", outputCol="features", withMean=True
    ).fit(vectors)
    kmeans = KMeans(k=n_segments, predictionCol="segment", maxIter=50, tol=0.02)
    best_model = fit_best_kmeans(scaler.transform(vectors), kmeans, n_init)
    return PipelineModel([*feature_pipeline.stages, scaler, best_model])


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``segment`` with the nearest centroid, including for customers unseen in training."""
    return model.transform(profiles).select(*profiles.columns, "segment")


def segment_customers(
    orders: DataFrame, model_path: str, promotion: Promotion = STANDARD_PROMOTION
) -> DataFrame:
    """Segment the customers in ``orders``, saving scaler and centroids as a ``PipelineModel``."""
    profiles = materialize(build_customer_profiles(orders, promotion))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    model = fit_segments(profiles)
    model.save(model_path)
    return assign_segments(profiles, model)
