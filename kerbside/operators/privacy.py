"""Aggregate trip flows at the finest grain that can be published without identifying a taxi."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import hour_start
from kerbside.operators import tallies
from kerbside.workspace import checkpoint

MIN_TAXIS = 5

# Each key list is a prefix of the next, so sorting by a longer one also satisfies the shorter ones.
_ROUTE_DATE_KEYS = ["pickup_zone", "dropoff_zone", "pickup_date"]
_ROUTE_HOUR_KEYS = [*_ROUTE_DATE_KEYS, "pickup_hour"]
_FINEST_KEYS = [*_ROUTE_HOUR_KEYS, "pickup_borough", "dropoff_borough"]

_FLOW_KEYS = ["level", "pickup_place", "dropoff_place", "period_start"]


def anonymize_flows(
    trips: DataFrame, min_taxis: int = MIN_TAXIS
) -> tuple[DataFrame, int]:
    """Return the k-anonymous flows and the number of suppressed trips.

    Level 1 groups by zone pair and hour, level 2 by zone pair and date, and level 3 by borough pair
    and date. Each level takes the trips not released at a finer one and releases groups with at
    least ``min_taxis`` distinct taxi IDs. Trips with a null ID count as trips, but not as taxis.
    """
    flows = checkpoint(
        _aggregate_flows_by_route(_aggregate_finest_grain(trips, min_taxis), min_taxis)
    )
    zone_flows = flows.filter("level < 3").select(
        *_FLOW_KEYS,
        F.expr("tallied_trips AS number_of_trips"),
        F.expr("try_divide(fare_sum, tallied_fares) AS average_total_fare"),
    )
    remaining_flows = flows.filter("level = 3")
    borough_flows = checkpoint(
        remaining_flows.groupBy(_FLOW_KEYS).agg(
            tallies.trip_count(remaining_flows).alias("number_of_trips"),
            tallies.average_fare(remaining_flows).alias("average_total_fare"),
            _meets_anonymity_threshold(F.count_distinct("witness"), min_taxis).alias(
                "is_safe"
            ),
        )
    )
    (suppressed_count,) = (
        borough_flows.filter("NOT is_safe").agg(F.sum("number_of_trips")).first()
    )
    return (
        zone_flows.union(borough_flows.filter("is_safe").drop("is_safe")),
        suppressed_count or 0,
    )


def _aggregate_finest_grain(trips: DataFrame, min_taxis: int) -> DataFrame:
    """Partially aggregate trips by route and hour, keeping up to ``min_taxis`` distinct taxi IDs.

    Each retained ID gets a row, in the ``witness`` column, and the first row holds the totals. A
    union of groups meets the threshold if and only if its retained IDs do, so one scan is enough.
    Input partitions are aggregated separately, so no task receives all taxis of a busy route.
    Groups with a null location or time retain no IDs.
    """
    keys = {name: tallies.key(trips, name) for name in _FINEST_KEYS}
    taxi_window = Window.partitionBy(*keys, "part").orderBy(F.asc_nulls_last("taxi_id"))
    group_window = taxi_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Salt each group round-robin. Hashing could put several of its large parts in one partition.
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_trips = (
        trips.withColumns(keys)
        .withColumn(
            "part",
            F.pmod(
                F.hash(*keys) % num_partitions + F.spark_partition_id(), num_partitions
            ),
        )
        .repartitionById(num_partitions, "part")
        .withColumn("row_no", F.row_number().over(taxi_window))
    )
    has_all_keys = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    is_first_taxi_row = F.col("row_no") == F.rank().over(taxi_window)
    is_retained_taxi = (
        has_all_keys
        & is_first_taxi_row
        & (F.dense_rank().over(taxi_window) <= min_taxis)
    )
    totals = (
        F.when(F.col("row_no") == 1, F.expr(agg_expr).over(group_window)).alias(name)
        for name, agg_expr in tallies.MEASURES.items()
    )
    partial_aggs = salted_trips.select(
        *keys, F.when(is_retained_taxi, F.col("taxi_id")).alias("witness"), *totals
    )
    return partial_aggs.filter("witness IS NOT NULL OR tallied_trips IS NOT NULL")


def _aggregate_flows_by_route(partial_aggs: DataFrame, min_taxis: int) -> DataFrame:
    """Return final level 1 and 2 flows, plus partial level 3 totals per route and ``witness``.

    Both zone levels nest within a route and date, so one shuffle assigns and aggregates them. Hours
    not released at level 1 have fewer than ``min_taxis`` IDs each, so ``collect_set`` stays small.
    """
    hour_window = Window.partitionBy(_ROUTE_HOUR_KEYS)
    date_window = Window.partitionBy(_ROUTE_DATE_KEYS)
    taxi_rank = F.dense_rank().over(hour_window.orderBy(F.asc_nulls_last("witness")))
    hourly_taxi_count = F.expr("max(if(witness IS NULL, 0, taxi_no))").over(hour_window)
    daily_taxi_count = F.size(
        F.expr("collect_set(if(is_safe_hour, NULL, witness))").over(date_window)
    )
    level = F.when(F.col("is_safe_hour"), 1).when(
        _meets_anonymity_threshold(daily_taxi_count, min_taxis), 2
    )
    generalized_cols = {
        "pickup_place": F.expr("if(level < 3, pickup_zone, pickup_borough)"),
        "dropoff_place": F.expr("if(level < 3, dropoff_zone, dropoff_borough)"),
        "period_start": hour_start(
            F.col("pickup_date"), F.expr("if(level = 1, pickup_hour, 0)")
        ),
        "witness": F.expr("if(level < 3, NULL, witness)"),
    }
    flows = (
        partial_aggs.repartition(*_ROUTE_DATE_KEYS)
        .withColumn("taxi_no", taxi_rank)
        .withColumn(
            "is_safe_hour", _meets_anonymity_threshold(hourly_taxi_count, min_taxis)
        )
        .withColumn("level", level.otherwise(3))
        .withColumns(generalized_cols)
    )
    totals = tallies.aggregate_trips(flows, *_ROUTE_DATE_KEYS, *_FLOW_KEYS, "witness")
    return totals.drop(*_ROUTE_DATE_KEYS, "distance_sum")


def _meets_anonymity_threshold(taxi_count: Column, min_taxis: int) -> Column:
    """Return whether a group has enough taxis to be released. At least one is always required."""
    return taxi_count >= max(min_taxis, 1)
