"""Cluster sites by their hourly traffic profiles."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktally.functions.log_dates import utc_hour
from linktally.functions.referrers import is_web
from linktally.operators.counts import count_by
from linktally.session import map_concurrently
from linktally.sinks.scratch import checkpoint_dataframe

MIN_REFERRALS = 20
NUM_CLUSTERS = 4

_HOURS_PER_DAY = 24
_NUM_RESTARTS = 4
_MAX_ITERATIONS = 100

logger = logging.getLogger(__name__)


def build_hourly_profiles(
    referrals: DataFrame, min_referrals: int = MIN_REFERRALS
) -> DataFrame:
    """Compute `n`, `profile` (traffic share per UTC hour) and `peak_hour` for each site with enough referrals."""
    hours = F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1))
    profile = F.transform(
        hours, lambda hour: F.zeroifnull(F.col("per_hour")[hour]) / F.col("n")
    )
    peak_hour = F.array_position("profile", F.array_max("profile")).cast("int") - 1
    return (
        count_by(
            referrals.filter(is_web()), "domain", utc_hour("event_time").alias("hour")
        )
        .groupBy("domain")
        .agg(
            F.sum("n").alias("n"),
            F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("per_hour"),
        )
        .filter(F.col("n") >= min_referrals)
        .select("domain", "n", profile.alias("profile"))
        .withColumn("peak_hour", peak_hour)
    )


def with_clusters(profiles: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Assign each profile to a cluster, using the best of several k-means runs with different seeds."""
    points = checkpoint_dataframe(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    distinct_profiles = sorted(
        profile
        for (profile,) in points.select("profile").distinct().take(n_clusters + 1)
    )
    if len(distinct_profiles) <= n_clusters:
        # No fitting is needed, and Spark's k-means fails with fewer distinct points than clusters.
        position = F.array_position(
            F.lit(distinct_profiles).cast("array<array<double>>"), F.col("profile")
        )
        return points.drop("features").withColumn("cluster", position.cast("int") - 1)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster",
        )
        return kmeans.fit(points)

    def model_selection_key(model: KMeansModel) -> tuple[int, float]:
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_clusters - n_nonempty, model.summary.trainingCost

    best_model = min(
        map_concurrently(profiles.sparkSession, fit, range(_NUM_RESTARTS)),
        key=model_selection_key,
    )
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning("the clusters were still moving after %d steps", _MAX_ITERATIONS)
    return best_model.transform(points).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size and centroid, the unweighted mean of its profiles."""
    mean_profile = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(_HOURS_PER_DAY))
    )
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("size"), mean_profile.alias("mean_profile")
    )


def with_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each site with the Euclidean distance from its profile to its cluster centroid."""
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("distance")
    broadcast_centroids = F.broadcast(
        centroids
    )  # Safe to broadcast: one row per cluster.
    return clustered.join(broadcast_centroids, "cluster").select(
        "domain", "n", "peak_hour", "cluster", distance
    )
