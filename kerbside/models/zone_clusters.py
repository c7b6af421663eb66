"""Cluster zones by their hourly pickup profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.expressions import constants
from kerbside.operators import demand, tallies
from kerbside.workspace import checkpoint

MAX_ITERATIONS = 1000
MAX_ATTEMPTS = 20


def cluster_zones(
    reportable_trips: DataFrame,
    num_clusters: int = 4,
    min_pickups: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Run k-means to convergence on each zone's distribution of pickups over the 24 hours.

    Counts are normalized to shares, so zones with similar profiles cluster together regardless of
    volume. Zones with fewer than ``min_pickups`` pickups are excluded as too sparse to profile.
    """
    if num_clusters < 2:
        raise ValueError(f"there must be at least two clusters, not {num_clusters}")
    hourly_counts = tallies.count_by(reportable_trips, "pickup_zone", "pickup_hour")
    # Sort so that centroid initialization is deterministic for a given seed.
    profiles = checkpoint(
        demand.build_hourly_profiles(hourly_counts)
        .filter(F.col("pickups") >= min_pickups)
        .selectExpr(
            "zone", "pickups", "transform(by_hour, trips -> trips / pickups) AS shares"
        )
        .sortWithinPartitions("zone")
    )
    distinct_profiles = profiles.select("shares").distinct().take(num_clusters)
    if len(distinct_profiles) > 1:
        assignments, centroids = _fit_kmeans(profiles, len(distinct_profiles), seed)
        centroid = F.array(*map(constants, centroids))[F.col("cluster")]
    else:
        assignments = profiles.withColumn("cluster", F.lit(0))
        centroid = F.col("shares")
    squared_diffs = "zip_with(shares, centre, (a, b) -> (a - b) * (a - b))"
    return assignments.withColumn("centre", centroid).selectExpr(
        "zone",
        "pickups AS number_of_pickups",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance_to_centre",
    )


def _fit_kmeans(
    profiles: DataFrame, num_clusters: int, seed: int
) -> tuple[DataFrame, list]:
    """Return cluster assignments and centroids, retrying with a new seed if a cluster is empty."""
    features = profiles.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(
        k=num_clusters, tol=1e-9, maxIter=MAX_ITERATIONS, predictionCol="cluster"
    )
    for attempt in range(MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features)
        if len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        ):
            return model.transform(features), model.clusterCenters()
    raise RuntimeError(
        f"no grouping into {num_clusters} clusters was found in {MAX_ATTEMPTS} attempts"
    )
