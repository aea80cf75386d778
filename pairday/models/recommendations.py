"""Product recommendations for customer emails, based on what similar customers buy.

K-means clusters customers by purchase history. Each customer is recommended their cluster's best
sellers followed by the global best sellers, excluding products they already bought. This avoids
scoring every customer-product pair or computing item-item similarities.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from pairday.functions.days import day_start
from pairday.models.clustering import fit_best_kmeans
from pairday.operators.skew import lookup_join
from pairday.session import cached
from pairday.settings import STANDARD_PROMOTION, Promotion
from pairday.storage import materialize

log = logging.getLogger(__name__)

RECOMMENDATION_SCHEMA = "customer_number string, rank int, sku string"
_GLOBAL_CLUSTER_ID = -1


@dataclass(frozen=True)
class HitRates:
    """Among customers who later bought a new SKU, the fraction who bought a recommended one.

    ``baseline`` is the hit rate when recommending only the global best sellers.
    """

    customers: int
    model: float | None
    baseline: float | None


def build_purchase_histories(
    orders: DataFrame, cutoff: date, promotion: Promotion
) -> DataFrame:
    """Split each customer's non-promoted SKUs into ``bought`` (before ``cutoff``) and ``later``."""
    eligible_skus = array_except("skus", lit([promotion.sku_a, promotion.sku_b]))
    before_cutoff = col("arrived_at") < day_start(lit(cutoff), promotion.zone)
    bought = collect_set(when(before_cutoff, col("sku")))
    return (
        orders.select(
            "customer_number", "arrived_at", explode(eligible_skus).alias("sku")
        )
        .groupBy("customer_number")
        .agg(
            bought.alias("bought"),
            array_except(collect_set("sku"), bought).alias("later"),
        )
        .filter(size("bought") > 0)
    )


def with_taste_clusters(
    histories: DataFrame, n_clusters: int, n_features: int = 8192
) -> DataFrame:
    """Cluster customers by purchase history and add the cluster ID as ``taste``."""
    hashing_tf = HashingTF(
        inputCol="bought", outputCol="hashed", numFeatures=n_features, binary=True
    )
    # Add an empty history to keep IDF weights positive; cosine distance needs non-zero vectors.
    purchases = histories.select("bought").union(
        histories.sparkSession.range(1).select(array())
    )
    idf_model = IDF(inputCol="hashed", outputCol="features").fit(
        hashing_tf.transform(purchases)
    )
    vectors = idf_model.transform(hashing_tf.transform(histories))
    kmeans = KMeans(
        k=n_clusters, predictionCol="taste", distanceMeasure="cosine", maxIter=12
    )
    clustered = fit_best_kmeans(vectors, kmeans).transform(vectors)
    return materialize(clustered.select(*histories.columns, "taste"))


def _rank_best_sellers(customers: DataFrame) -> DataFrame:
    """Rank SKUs by buyer count, per cluster and globally. The rank is returned as ``place``."""
    rank_window = Window.partitionBy("chart").orderBy(desc("count"), "sku")
    return materialize(
        customers.select(
            "bought", explode(array("taste", lit(_GLOBAL_CLUSTER_ID))).alias("chart")
        )
        .select("chart", explode("bought").alias("sku"))
        .groupBy("chart", "sku")
        .count()
        .select("chart", row_number().over(rank_window).alias("place"), "sku")
    )


def with_offers(customers: DataFrame, top_k: int) -> DataFrame:
    """Add each customer's ``top_k`` personalized ``offers`` and global ``baseline_offers``.

    For a customer who bought m SKUs, the top m + ``top_k`` entries of a ranking contain at least
    ``top_k`` new SKUs, provided it is that long. Joining only those entries gives exact results and
    scales linearly with the number of purchases.
    """
    candidate_ranks = customers.select(
        "customer_number",
        "taste",
        explode(sequence(lit(1), size("bought") + top_k)).alias("place"),
    ).withColumn("chart", explode(array("taste", lit(_GLOBAL_CLUSTER_ID))))
    entry = struct("place", "sku")
    is_global = col("chart") == _GLOBAL_CLUSTER_ID
    rankings = (
        lookup_join(
            candidate_ranks,
            _rank_best_sellers(customers),
            ["chart", "place"],
            ["customer_number"],
        )
        .groupBy("customer_number")
        .agg(
            sort_array(collect_list(when(~is_global, entry)))["sku"].alias("own_chart"),
            sort_array(collect_list(when(is_global, entry)))["sku"].alias("shop_chart"),
        )
    )
    candidates = {
        "offers": concat("own_chart", "shop_chart"),
        "baseline_offers": "shop_chart",
    }
    offer_columns = {
        name: F.slice(array_except(skus, "bought"), 1, top_k)
        for name, skus in candidates.items()
    }
    joined = customers.join(rankings, "customer_number")
    return joined.withColumns(offer_columns).drop("own_chart", "shop_chart")


def recommend(
    orders: DataFrame,
    cutoff: date,
    output_path: str,
    promotion: Promotion = STANDARD_PROMOTION,
    top_k: int = 5,
    n_clusters: int = 24,
) -> HitRates:
    """Write ranked recommendations from orders before ``cutoff`` and evaluate on later orders."""
    customers = with_taste_clusters(
        materialize(build_purchase_histories(orders, cutoff, promotion)), n_clusters
    )
    with cached(with_offers(customers, top_k).drop("bought")) as offers_df:
        ranked = offers_df.select(
            "customer_number", posexplode("offers").alias("rank", "sku")
        )
        ranked.withColumn("rank", col("rank") + 1).write.parquet(output_path)
        rate_exprs = (
            avg(arrays_overlap(offers_col, "later").cast("int"))
            for offers_col in ("offers", "baseline_offers")
        )
        hit_rates = HitRates(
            *offers_df.filter(size("later") > 0).agg(count("*"), *rate_exprs).first()
        )
    log.info("recommendations from %s on: %s", cutoff, hit_rates)
    return hit_rates
