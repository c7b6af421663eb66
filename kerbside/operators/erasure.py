"""Track and audit taxi erasure (right-to-be-forgotten) requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators import cleaning, insights, tallies
from kerbside.operators.joins import join_lookup
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import PICKUP_TIME


def audit_erasures(
    erased_taxis: DataFrame, trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count the trips still stored for each erased taxi, and those excluded from reports."""
    entry_counts = (
        erased_taxis.filter("taxi_id IS NOT NULL")
        .groupBy("taxi_id")
        .agg(F.expr("count(*) AS times_listed"))
    )
    trip_stats = (
        join_lookup(trips, erased_taxis.select("taxi_id"), "taxi_id", "left_semi")
        .groupBy("taxi_id")
        .agg(
            F.expr("count(*) AS trips_held"),
            F.count_if(cleaning.is_in_period(rules) & cleaning.has_distance()).alias(
                "trips_withheld"
            ),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )
    return entry_counts.join(trip_stats, "taxi_id", "left").fillna(
        0, ["trips_held", "trips_withheld"]
    )


def build_erasure_entries(erased_taxis: DataFrame, requests: DataFrame) -> DataFrame:
    """Union the erasure list and parsed requests as ``taxi_id``, ``file_name`` and ``requests``.

    Entries from the existing erasure list have a null file name.
    """
    existing_entries = erased_taxis.selectExpr(
        "taxi_id", "string(NULL) AS file_name", "0L AS requests"
    )
    request_entries = requests.groupBy("taxi_id", "file_name").agg(
        F.expr("count(*) AS requests")
    )
    return existing_entries.unionByName(request_entries).filter("taxi_id IS NOT NULL")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep one entry per taxi and file, so that merging a file is idempotent."""
    return entries.groupBy("taxi_id", "file_name").agg(
        F.expr("max(requests) AS requests")
    )


def summarize_erasure_requests(entries: DataFrame) -> DataFrame:
    """Return each taxi's first request file (null if already listed) and total request count."""
    return entries.groupBy("taxi_id").agg(
        F.expr(
            "CASE WHEN every(file_name IS NOT NULL) THEN min(file_name) END AS added_by"
        ),
        F.expr("sum(requests) AS requests"),
    )


def dropoff_stats_without_erased(totals: DataFrame) -> DataFrame:
    """Return the number of erased dropoffs and statistics for the remaining trips per zone.

    ``totals`` is aggregated by ``dropoff_zone`` and ``is_erased``. Remaining trips are summed
    separately: subtracting from published sums would leak erased fares through rounding error.
    """
    removed = tallies.count_by(totals.filter("is_erased"), "dropoff_zone")
    remaining = insights.dropoff_stats_by(totals.filter("NOT is_erased"), "zone")
    return removed.toDF("zone", "removed_dropoffs").join(remaining, "zone", "full")
