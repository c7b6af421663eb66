"""Predict a trip's dropoff zone from its pickup zone and hour.

Trip counts are smoothed hierarchically: a zone's hourly destination distribution uses its all-day
distribution as a prior, which in turn uses the citywide one. High-volume zones and hours are
dominated by their own counts, while sparse or unseen ones still get a full set of predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import format_hour
from kerbside.workspace import checkpoint

# Prior strength: the trip count at which a level and its parent level have equal weight.
ZONE_PRIOR_TRIPS = 10
HOUR_PRIOR_TRIPS = 300

_CONTEXT_KEYS = ["pickup_zone", "pickup_hour"]


def predict_top_dropoffs(
    training: DataFrame, contexts: DataFrame, top_k: int = 5
) -> DataFrame:
    """Predict the ``top_k`` dropoff zones per ``pickup_zone`` and ``pickup_hour`` in ``contexts``.

    ``training`` holds ``trips`` by pickup zone, pickup hour and ``dropoff_zone``.

    Destinations unobserved at a level keep their parent-level order, so only the observed
    destinations and the parent's ``top_k`` need to be scored.
    """
    distinct_contexts = contexts.select(*_CONTEXT_KEYS).distinct()

    total_trips = training.agg(F.sum("trips")).scalar()
    city_probs = checkpoint(
        training.groupBy("dropoff_zone")
        .agg(F.expr("sum(trips) AS trips"))
        .select("dropoff_zone", (F.col("trips") / total_trips).alias("probability"))
    )
    city_top_k = city_probs.orderBy(F.desc("probability"), "dropoff_zone").limit(top_k)
    zone_candidates = (
        distinct_contexts.select("pickup_zone")
        .withColumn("names", city_top_k.agg(F.collect_list("dropoff_zone")).scalar())
        .selectExpr("pickup_zone", "explode(names) AS dropoff_zone")
    )
    zone_probs = checkpoint(
        _smooth(
            training, zone_candidates, city_probs, ["pickup_zone"], ZONE_PRIOR_TRIPS
        )
    )

    is_top_k = F.col("rank") <= top_k
    hour_candidates = distinct_contexts.join(zone_probs.filter(is_top_k), "pickup_zone")
    hour_counts = training.join(distinct_contexts, _CONTEXT_KEYS, "left_semi")
    hour_probs = _smooth(
        hour_counts, hour_candidates, zone_probs, _CONTEXT_KEYS, HOUR_PRIOR_TRIPS
    )
    return hour_probs.filter(is_top_k).select(
        "pickup_zone",
        format_hour("pickup_hour").alias("hour_of_day"),
        "rank",
        "dropoff_zone",
        "probability",
    )


def _smooth(
    observed: DataFrame,
    candidates: DataFrame,
    priors: DataFrame,
    keys: Sequence[str],
    prior_trips: int,
) -> DataFrame:
    """Rank observed and candidate destinations per ``keys``, smoothed towards ``priors``."""
    group_keys = [*keys, "dropoff_zone"]
    join_keys = [*keys[:-1], "dropoff_zone"]
    counts = (
        observed.select(*group_keys, "trips")
        .union(candidates.selectExpr(*group_keys, "0L"))
        .groupBy(*group_keys)
        .agg(F.expr("sum(trips) AS trips"))
        .join(priors.selectExpr(*join_keys, "probability AS prior"), join_keys)
    )
    window = Window.partitionBy(*keys)
    smoothed_count = F.expr(f"trips + {prior_trips} * prior")
    probability = smoothed_count / (F.sum("trips").over(window) + prior_trips)
    rank_window = window.orderBy(F.desc("probability"), "dropoff_zone")
    return counts.select(*group_keys, probability.alias("probability")).withColumn(
        "rank", F.row_number().over(rank_window)
    )
