"""Per-taxi trip sequence analysis.

All unconfigured meters send the same ID, so ``taxi_id`` can be heavily skewed. The trips of such a
hot key are never sorted in a single task: they are processed in slices, and only one or two rows
per slice go into the window over the whole taxi.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import interval_literal, minutes_between
from kerbside.functions.expressions import with_pushdown_barrier
from kerbside.operators import geocoding
from kerbside.operators.joins import join_lookup
from kerbside.sources.schemas import (
    DROPOFF_CELL,
    DROPOFF_TIME,
    PICKUP_CELL,
    PICKUP_TIME,
)
from kerbside.workspace import checkpoint

MAX_SHIFT_GAP = timedelta(hours=3)
MAX_IDLE_TIME = timedelta(minutes=60)

# A taxi ID with more trips than this is split into slices of roughly this size, or into larger
# ones if that would create too many tasks.
TRIPS_PER_SLICE = 250_000
MAX_SLICES = 50_000

_TRIP_ORDER = (PICKUP_TIME, DROPOFF_TIME, PICKUP_CELL, DROPOFF_CELL)
_TRIP_KEY = ("taxi_id", *_TRIP_ORDER)


def sessionize_shifts(
    trips: DataFrame, max_gap: timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Return one row per shift: a sequence of a taxi's pickups with no gap above ``max_gap``.

    Trips are pre-aggregated into time slices of that length, which cannot contain a larger gap.
    """
    gap_seconds = max_gap // timedelta(seconds=1)
    if gap_seconds < 1:
        raise ValueError(f"a break lasts at least a second, not {max_gap}")
    slices = (
        trips.filter(f"taxi_id IS NOT NULL AND {PICKUP_TIME} IS NOT NULL")
        .groupBy("taxi_id", _time_slice(gap_seconds))
        .agg(
            F.min(PICKUP_TIME).alias("earliest"),
            F.max(PICKUP_TIME).alias("latest"),
            F.expr("count(*) AS trips"),
            F.expr("sum(trip_distance) AS distance"),
            F.expr("sum(fare_amount) AS fares"),
        )
    )
    taxi_window = Window.partitionBy("taxi_id").orderBy("slice")
    is_new_shift = F.col("earliest") - F.lag("latest").over(
        taxi_window
    ) > interval_literal(max_gap)
    return (
        slices.withColumn("follows_break", is_new_shift)
        .withColumn("shift", F.count_if("follows_break").over(taxi_window))
        .groupBy("taxi_id", "shift")
        .agg(
            F.expr("min(earliest) AS first_pickup"),
            F.expr("max(latest) AS last_pickup"),
            F.expr("sum(trips) AS number_of_trips"),
            F.expr("sum(distance) AS distance_total"),
            F.expr("sum(fares) AS fare_total"),
        )
        .drop("shift")
    )


def with_previous_trip(
    trips: DataFrame, trips_per_slice: int = TRIPS_PER_SLICE
) -> DataFrame:
    """Deduplicate trips and add the ``previous`` trip's times and cells.

    Trips are ordered by pickup time, dropoff time and cells. Trips with a null in any of these or
    in the taxi ID are dropped, as is each taxi's first trip. Non-skewed taxis need only one
    shuffle, so the few hot keys are identified first and only their trips are sliced.
    ``trips_per_slice`` affects only partitioning, not the result.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in _TRIP_KEY)
    complete_trips = trips.select(*_TRIP_KEY).filter(is_complete)
    trip_counts = trips.groupBy("taxi_id").count().dropna()
    hot_keys = checkpoint(trip_counts.filter(F.col("count") > trips_per_slice))
    num_hot_keys, num_skewed_trips = hot_keys.agg(F.count("*"), F.sum("count")).first()
    if not num_hot_keys:
        return _add_previous_trip_by_taxi(complete_trips)
    regular_trips, skewed_trips = (
        join_lookup(complete_trips, hot_keys, "taxi_id", how, lookup_rows=num_hot_keys)
        for how in ("left_anti", "left_semi")
    )
    num_slices = min(num_skewed_trips // trips_per_slice + 1, MAX_SLICES)
    return _add_previous_trip_by_taxi(regular_trips).unionByName(
        _add_previous_trip_by_slice(skewed_trips, num_slices)
    )


def _add_previous_trip_by_taxi(trips: DataFrame) -> DataFrame:
    # Duplicates are adjacent after sorting, so dropping rows equal to the previous one removes them.
    with_previous = trips.withColumn("previous", _lag_trip("taxi_id"))
    return with_previous.filter(F.col("previous") != F.struct(*_TRIP_ORDER))


def _add_previous_trip_by_slice(trips: DataFrame, num_slices: int) -> DataFrame:
    # Range partitions of distinct trips stay balanced even if a stuck clock repeats one timestamp.
    partitioned = trips.distinct().repartitionByRange(num_slices, *_TRIP_KEY)
    slice_window = Window.partitionBy("taxi_id", "slice").orderBy(*_TRIP_ORDER)
    # Range boundaries are sampled, so checkpoint to give both uses below the same slices.
    with_previous = checkpoint(
        partitioned.withColumn("slice", F.spark_partition_id()).select(
            *_TRIP_KEY,
            _lag_trip("taxi_id", "slice").alias("previous"),
            F.lead("slice").over(slice_window).isNull().alias("closes_slice"),
        )
    )
    # Link the first trip of each slice to the last trip of the taxi's previous slice.
    boundary_trips = (
        with_previous.filter("previous IS NULL OR closes_slice")
        .withColumn("before_slice", _lag_trip("taxi_id"))
        .filter("previous IS NULL")
        .select(*_TRIP_KEY, F.col("before_slice").alias("previous"))
    )
    return (
        with_previous.drop("closes_slice")
        .unionByName(boundary_trips)
        .filter("previous IS NOT NULL")
    )


def _lag_trip(*partition_columns: str) -> Column:
    return F.lag(F.struct(*_TRIP_ORDER)).over(
        Window.partitionBy(*partition_columns).orderBy(*_TRIP_ORDER)
    )


def summarize_deadhead_trips(
    trips: DataFrame, zone_cells: DataFrame, max_idle_time: timedelta = MAX_IDLE_TIME
) -> DataFrame:
    """Count moves from a dropoff zone to the same taxi's next pickup zone, with mean idle time."""
    previous_dropoff = F.col(f"previous.{DROPOFF_TIME}")
    next_pickup = F.col(PICKUP_TIME)
    # A deadhead is a trip without passengers, starting at the previous trip's dropoff.
    deadheads = (
        with_previous_trip(trips)
        .withColumn(
            "idle_minutes",
            with_pushdown_barrier(minutes_between(previous_dropoff, next_pickup)),
        )
        .filter(F.col("idle_minutes").between(0, max_idle_time / timedelta(minutes=1)))
        .select(
            F.col(f"previous.{DROPOFF_CELL}").alias(PICKUP_CELL),
            F.col(PICKUP_CELL).alias(DROPOFF_CELL),
            "idle_minutes",
        )
    )
    return (
        geocoding.join_both_ends(
            deadheads, geocoding.resolve_zone_per_cell(zone_cells), "inner"
        )
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(F.count("*"), F.avg("idle_minutes"))
        .toDF("from_zone", "to_zone", "moves", "average_idle_minutes")
    )


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Count trips that start before the previous trip ends, for each taxi with any overlaps."""
    return (
        with_previous_trip(trips)
        .groupBy("taxi_id")
        .agg(
            F.expr("count(*) + 1 AS number_of_trips"),
            F.expr(
                f"count_if({PICKUP_TIME} < previous.{DROPOFF_TIME}) AS overlapping_trips"
            ),
        )
        .filter("overlapping_trips > 0")
        .selectExpr("*", "overlapping_trips / number_of_trips AS overlap_share")
    )


def activity(trips: DataFrame) -> DataFrame:
    """Return each taxi's trip count, active dates, first and last pickup, and last dropoff cell."""
    trip_activity = trips.filter("taxi_id IS NOT NULL").selectExpr(
        "taxi_id",
        "1 AS number_of_trips",
        f"{PICKUP_TIME} AS first_pickup",
        f"{PICKUP_TIME} AS last_pickup",
        f"{DROPOFF_CELL} AS last_dropoff_cell",
    )
    return _aggregate_taxi_activity(
        trip_activity, F.collect_set(F.to_date("first_pickup"))
    )


def merge_activity(activities: DataFrame) -> DataFrame:
    """Merge ``activity`` results into one row per taxi, regardless of input order."""
    return _aggregate_taxi_activity(
        activities, F.array_distinct(F.flatten(F.collect_list("active_dates")))
    )


def _aggregate_taxi_activity(df: DataFrame, active_dates: Column) -> DataFrame:
    latest_trip = F.max(F.struct("last_pickup", "last_dropoff_cell"))
    return df.groupBy("taxi_id").agg(
        F.expr("sum(number_of_trips) AS number_of_trips"),
        F.size(active_dates).alias("active_days"),
        F.expr("min(first_pickup) AS first_pickup"),
        F.expr("max(last_pickup) AS last_pickup"),
        latest_trip["last_dropoff_cell"].alias("last_dropoff_cell"),
        active_dates.alias("active_dates"),
    )


def _time_slice(seconds: int) -> Column:
    # unix_timestamp truncates towards zero, so shift pre-1970 times to keep the seconds on either
    # side of the epoch distinct.
    is_before_epoch = F.expr(f"{PICKUP_TIME} < TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    epoch_seconds = F.unix_timestamp(PICKUP_TIME) - is_before_epoch.cast("int")
    return F.floor(epoch_seconds / seconds).alias("slice")
