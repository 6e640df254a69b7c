"""K-means clustering with multiple restarts to reduce sensitivity to initialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.session import map_concurrently
from quotemill.sources.scratch import materialize


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, restarts: int = 6
) -> DataFrame:
    """Add each point's zero-based ``cluster`` ID and its ``center``, the cluster centroid.

    Produces ``k`` clusters, or one per distinct point if there are fewer. A single run can converge
    to a poor local optimum, so restarts run concurrently and the lowest-cost model is used.
    """
    vectors = materialize(points).withColumn(
        "_vector", array_to_vector(F.array(*feature_cols))
    )
    if vectors.isEmpty():
        return points.withColumns(
            {"cluster": F.lit(0), "center": F.array(*feature_cols)}
        )

    def fit(seed: int) -> KMeansModel:
        # Use k initialization steps so that a few outliers cannot exhaust them all.
        estimator = KMeans(k=k, initSteps=k, seed=seed)
        return (
            estimator.setFeaturesCol("_vector").setPredictionCol("cluster").fit(vectors)
        )

    models = map_concurrently(points.sparkSession, fit, range(restarts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(vectors)
    centroids = assignments.groupBy("cluster").agg(
        F.array(*map(F.avg, feature_cols)).alias("center")
    )
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(*points.columns, "cluster", "center")
