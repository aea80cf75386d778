"""K-means clustering that handles datasets with fewer distinct points than clusters."""

from pyspark.ml import Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from pairday.session import cached


def fit_best_kmeans(df: DataFrame, kmeans: KMeans, n_init: int = 1) -> Transformer:
    """Fit ``kmeans`` on ``features`` with ``n_init`` seeds and return the lowest-cost model."""
    with cached(df.select("features")) as features:
        # Cap k because Spark fails when it exceeds the number of distinct points.
        n_clusters = features.distinct().limit(kmeans.getK()).count()
        if n_clusters < 2:
            single_cluster_sql = (
                f"SELECT *, 0 AS {kmeans.getPredictionCol()} FROM __THIS__"
            )
            return SQLTransformer(statement=single_cluster_sql)
        models = [
            kmeans.fit(features, {kmeans.k: n_clusters, kmeans.seed: seed})
            for seed in range(n_init)
        ]
    return min(models, key=lambda model: model.summary.trainingCost)
