"""Filters that select valid trips. A null time or distance fails the corresponding check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    minutes_between,
    parse_timestamp_ntz,
    timestamp_ntz_literal,
)
from kerbside.functions.expressions import with_pushdown_barrier
from kerbside.operators.joins import join_lookup
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import DROPOFF_TIME, PICKUP_TIME

MIN_DURATION_MINUTES = 1
MAX_DURATION_MINUTES = 180


def is_in_period(rules: TripRules = DEFAULT_RULES) -> Column:
    """Check whether the pickup time is within the reporting period, bounds inclusive."""
    return F.col(PICKUP_TIME).between(
        timestamp_ntz_literal(rules.period_start),
        timestamp_ntz_literal(rules.period_end),
    )


def has_distance() -> Column:
    """Check whether the trip distance is positive."""
    return F.expr("trip_distance > 0")


def is_within_cap(rules: TripRules = DEFAULT_RULES) -> Column:
    """Check whether the unrounded trip distance is at most the distance cap."""
    return F.col("trip_distance") <= rules.max_distance


def filter_in_period(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips picked up in the reporting period.

    Spark can't skip Parquet files using TIMESTAMP_NTZ filters. For a table partitioned by
    ``pickup_date``, such as a ``DailyTripTable``, partitions outside the period are pruned.
    """
    if ("pickup_date", "date") in trips.dtypes:
        start_date = rules.period_start.date()
        end_date = rules.period_end.date()
        trips = trips.filter(F.col("pickup_date").between(start_date, end_date))
    return trips.filter(is_in_period(rules))


def filter_positive_distance(trips: DataFrame) -> DataFrame:
    """Keep trips with a positive distance."""
    return trips.filter(has_distance())


def filter_within_cap(trips: DataFrame, rules: TripRules = DEFAULT_RULES) -> DataFrame:
    """Keep trips that do not exceed the distance cap."""
    return trips.filter(is_within_cap(rules))


def drop_erased(trips: DataFrame, erased_taxis: DataFrame) -> DataFrame:
    """Remove all trips of taxis on the erasure list.

    Trips with a null taxi ID belong to no taxi, so they are kept even if the list contains a null.
    """
    return join_lookup(trips, erased_taxis.select("taxi_id"), "taxi_id", "left_anti")


def flag_erased(trips: DataFrame, erased_taxis: DataFrame) -> DataFrame:
    """Add a non-null ``is_erased`` flag. Duplicate erasure entries don't duplicate trips."""
    erased_ids = erased_taxis.selectExpr("taxi_id", "true AS is_erased").distinct()
    flagged = join_lookup(trips, erased_ids, "taxi_id", "left")
    return flagged.withColumn("is_erased", F.expr("is_erased IS NOT NULL"))


def clean(
    trips: DataFrame, erased_taxis: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Keep trips in the reporting period with a positive distance, excluding erased taxis.

    The distance cap is applied separately, because the report used to choose the cap needs the
    trips that exceed it.
    """
    return drop_erased(
        filter_positive_distance(filter_in_period(trips, rules)), erased_taxis
    )


def with_valid_duration(trips: DataFrame) -> DataFrame:
    """Add the duration as ``actual_minutes`` and keep trips where it is within the valid range."""
    minutes = minutes_between(F.col(PICKUP_TIME), F.col(DROPOFF_TIME))
    with_duration = trips.withColumn("actual_minutes", with_pushdown_barrier(minutes))
    return with_duration.filter(
        F.col("actual_minutes").between(MIN_DURATION_MINUTES, MAX_DURATION_MINUTES)
    )


def parse_pickup_times(trips: DataFrame) -> DataFrame:
    """Parse pickup time strings as TIMESTAMP_NTZ; unparseable values become null."""
    return trips.withColumn(
        PICKUP_TIME, with_pushdown_barrier(parse_timestamp_ntz(F.col(PICKUP_TIME)))
    )
