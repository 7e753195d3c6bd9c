"""K-means clustering of artists by the weather and time of day of their plays."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.clock import TIMES_OF_DAY
from playcast.session import checkpoint

NUM_CLUSTERS = 8
MIN_PLAYS = 10

# Clustering has converged once no artist is closer to another centroid by more than this.
TOLERANCE = 0.005

Centroids = list[list[float]]


def artist_profiles(
    enriched: DataFrame, codes: DataFrame, min_plays: int = MIN_PLAYS
) -> DataFrame:
    """Compute each artist's ``profile``: its share of plays per weather category and time of day."""
    categories = sorted(
        row.category for row in codes.select("category").distinct().collect()
    )
    conditions = [F.col("weather_category") == name for name in categories]
    conditions += [F.col("time_of_day") == name for name in TIMES_OF_DAY]
    shares = [F.count_if(condition) / F.count("*") for condition in conditions]
    return (
        enriched.where(F.col("weather_category").isNotNull())
        .groupBy("artist_name")
        .agg(F.count("*").alias("play_count"), F.array(*shares).alias("profile"))
        .where(F.col("play_count") >= min_plays)
    )


def cluster_artists(
    profiles: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Assign artists to ``k`` non-empty clusters, or fewer if there are too few distinct profiles.

    MLlib provides the initial centroids. It may stop with an empty cluster or with centroids that
    are not the means of their members, so extra iterations correct both until convergence.
    """
    profiles = checkpoint(profiles)
    samples = [row.profile for row in profiles.select("profile").distinct().take(k + 1)]
    if len(samples) > k > 1:
        features = profiles.select(array_to_vector(F.col("profile")).alias("features"))
        model = KMeans(k=k, seed=seed, maxIter=100, tol=TOLERANCE / 10).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        centroids = sorted(samples)[:k] or [[0.0]]

    while True:
        assignments = profiles.withColumn("cluster_id", _nearest_centroid(centroids))
        means = _compute_centroids(assignments, len(centroids[0]))
        if len(means) < min(k, len(samples)):
            farthest = profiles.orderBy(
                F.array_min(_centroid_distances(means)).desc(), "profile"
            ).first()
            centroids = [*means, farthest.profile]
            continue
        distances = _centroid_distances(means or centroids)
        result = assignments.withColumn(
            "distance", F.get(distances, F.col("cluster_id").cast("int"))
        )
        if result.where(
            F.col("distance") > F.array_min(distances) + TOLERANCE
        ).isEmpty():
            return result.drop("profile")
        centroids = means


def _centroid_distances(centroids: Centroids) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.lit(centroids), euclidean_distance)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _centroid_distances(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1


def _compute_centroids(assignments: DataFrame, num_features: int) -> Centroids:
    """Return the centroids of the non-empty clusters, ordered by cluster id."""
    mean = F.array(*[F.avg(F.col("profile")[index]) for index in range(num_features)])
    return [
        centroid
        for _, centroid in sorted(assignments.groupBy("cluster_id").agg(mean).collect())
    ]
