"""Origin-destination flow reports. All functions take cleaned, capped and geocoded trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import format_hour, minutes_between
from kerbside.functions.expressions import with_pushdown_barrier
from kerbside.operators import insights, tallies
from kerbside.operators.order_statistics import compute_exact_quantiles
from kerbside.sources.schemas import DROPOFF_TIME, PICKUP_TIME
from kerbside.workspace import checkpoint


def dropoff_rollup(trips: DataFrame) -> DataFrame:
    """Roll up dropoff statistics by zone, borough and city, with each row's share of its parent."""
    # Pre-aggregate so that the rollup triples a few hundred rows instead of every trip.
    zone_totals = tallies.aggregate_trips(
        trips, "dropoff_borough", "dropoff_zone"
    ).withColumnsRenamed({"dropoff_borough": "borough", "dropoff_zone": "zone"})
    rollup_df = zone_totals.rollup("borough", "zone").agg(
        F.expr("decode(grouping_id(), 0, 'zone', 1, 'borough', 'city') AS level"),
        *insights.dropoff_stats(zone_totals),
    )
    parent_window = Window.partitionBy(
        "level", F.expr("CASE WHEN level = 'zone' THEN borough END")
    )
    dropoff_count = F.col("number_of_dropoffs")
    return rollup_df.select(
        "level",
        "borough",
        "zone",
        dropoff_count,
        "average_total_fare",
        "average_trip_distance",
        (dropoff_count / F.sum(dropoff_count).over(parent_window)).alias(
            "share_of_parent"
        ),
    )


def borough_matrix(trips: DataFrame) -> DataFrame:
    """Return trip count, pickup share and average fare per borough pair, including empty pairs."""
    pair_stats = checkpoint(
        trips.groupBy("pickup_borough", "dropoff_borough").agg(
            tallies.trip_count(trips).alias("trips"),
            tallies.average_fare(trips).alias("average_total_fare"),
        )
    )
    boroughs = pair_stats.selectExpr(
        "stack(2, pickup_borough, dropoff_borough) AS name"
    ).distinct()
    all_pairs = boroughs.withColumn(
        "names", boroughs.agg(F.collect_list("name")).scalar()
    ).selectExpr("name AS pickup_borough", "explode(names) AS dropoff_borough")
    trip_count = F.expr("coalesce(trips, 0)")
    total_pickups = F.sum(trip_count).over(Window.partitionBy("pickup_borough"))
    return all_pairs.join(
        pair_stats, ["pickup_borough", "dropoff_borough"], "left"
    ).select(
        "pickup_borough",
        "dropoff_borough",
        trip_count.alias("number_of_trips"),
        F.try_divide(trip_count, total_pickups).alias("share_of_pickups"),
        "average_total_fare",
    )


def net_flow_by_hour(trips: DataFrame) -> DataFrame:
    """Return dropoffs minus pickups per zone and hour, attributing both to the pickup hour."""
    trip_ends = trips.withColumn(
        "pickup_hour", tallies.key(trips, "pickup_hour")
    ).selectExpr(
        "pickup_hour",
        "stack(2, pickup_zone, true, dropoff_zone, false) AS (zone, is_pickup)",
    )
    counts = trip_ends.groupBy("zone", "pickup_hour").agg(
        F.expr("count_if(is_pickup) AS number_of_pickups"),
        F.expr("count_if(NOT is_pickup) AS number_of_dropoffs"),
    )
    return counts.select(
        "zone",
        format_hour("pickup_hour").alias("hour_of_day"),
        "number_of_pickups",
        "number_of_dropoffs",
        F.expr("number_of_dropoffs - number_of_pickups AS net_inflow"),
    )


def travel_times(trips: DataFrame) -> DataFrame:
    """Return the median and 90th percentile of positive trip durations per zone pair."""
    minutes = with_pushdown_barrier(
        minutes_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))
    )
    trips_with_duration = trips.withColumn("minutes", minutes).filter("minutes > 0")
    quantiles = {"median_minutes": 0.5, "slow_minutes": 0.9}
    by_pair = compute_exact_quantiles(
        trips_with_duration, ["pickup_zone", "dropoff_zone"], "minutes", quantiles
    )
    return by_pair.withColumnRenamed("group_size", "number_of_trips")
