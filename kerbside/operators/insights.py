"""The seven standard reports.

Report 1 uses cleaned trips; the others use cleaned, capped and geocoded trips. Each function also
accepts pre-aggregated trips (see ``tallies``) that include its grouping keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import days_between_inclusive, format_hour
from kerbside.operators import cleaning, geocoding, tallies
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import PICKUP_TIME
from kerbside.workspace import checkpoint

TOP_DROPOFFS = 5


def fare_by_distance_bin(rows: DataFrame) -> DataFrame:
    """Return average fare and trip count per one-mile bin. Extreme distances share a null bin."""
    bin_stats = tallies.group_by(rows, "distance_bin").agg(
        tallies.average_fare(rows).alias("average_total_fare"),
        tallies.trip_count(rows).alias("number_of_trips"),
    )
    return bin_stats.withColumnRenamed("distance_bin", "trip_distance")


def count_pickups_by(rows: DataFrame, level: str, key_alias: str = "zone") -> DataFrame:
    """Count pickups per ``zone`` or ``borough``. Both published reports name the key ``zone``."""
    return tallies.count_by(rows, f"pickup_{level}").toDF(
        key_alias, "number_of_pickups"
    )


def dropoff_stats(rows: DataFrame) -> list[Column]:
    """Return aggregate expressions for dropoff count, average fare and average distance."""
    return [
        tallies.trip_count(rows).alias("number_of_dropoffs"),
        tallies.average_fare(rows).alias("average_total_fare"),
        tallies.average_distance(rows).alias("average_trip_distance"),
    ]


def dropoff_stats_by(
    rows: DataFrame, level: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``dropoff_stats`` per ``zone`` or ``borough`` and any extra keys in ``within``."""
    stats = tallies.group_by(rows, *within, f"dropoff_{level}").agg(
        *dropoff_stats(rows)
    )
    return stats.withColumnRenamed(f"dropoff_{level}", level)


def trips_by_zone_pair(rows: DataFrame) -> DataFrame:
    """Count trips from each pickup zone to each dropoff zone."""
    return tallies.count_by(
        rows, "pickup_zone", "dropoff_zone", name="number_of_dropoffs"
    )


def rank_dropoffs(zone_pairs: DataFrame) -> DataFrame:
    """Rank ``trips_by_zone_pair`` from 1 within each pickup zone, breaking ties by zone name."""
    rank_window = Window.partitionBy("pickup_zone").orderBy(
        F.desc("number_of_dropoffs"), "dropoff_zone"
    )
    return zone_pairs.withColumn("rank", F.row_number().over(rank_window))


def top_dropoffs(rows: DataFrame, top_n: int = TOP_DROPOFFS) -> DataFrame:
    """Return the ``top_n`` most frequent dropoff zones for each pickup zone."""
    return rank_dropoffs(trips_by_zone_pair(rows)).filter(F.col("rank") <= top_n)


def calendar_span(rows: DataFrame) -> DataFrame:
    """Return one row with the first and last pickup dates and the inclusive day count."""
    pickup_date = tallies.key(rows, "pickup_date")
    date_range = rows.agg(
        F.min(pickup_date).alias("first_date"), F.max(pickup_date).alias("last_date")
    )
    return date_range.withColumn(
        "days_count", days_between_inclusive("first_date", "last_date")
    )


def average_trips_per_hour(rows: DataFrame) -> DataFrame:
    """Return the average daily trip count for each hour of the day.

    The denominator is the full date range, so days without trips lower the average.
    """
    pickup_date = tallies.key(rows, "pickup_date")
    return _compute_hourly_averages(rows, earliest=pickup_date, latest=pickup_date)


def _compute_hourly_averages(
    rows: DataFrame, earliest: Column | str, latest: Column | str
) -> DataFrame:
    hourly_counts = tallies.group_by(rows, "pickup_hour").agg(
        tallies.trip_count(rows).alias("trips"),
        F.to_date(F.min(earliest)).alias("first_date"),
        F.to_date(F.max(latest)).alias("last_date"),
    )
    # At most 24 rows remain, so collect them into an array next to the day count to avoid a join.
    summary = hourly_counts.agg(
        F.expr("collect_list(struct(pickup_hour, trips)) AS hours"),
        days_between_inclusive(F.min("first_date"), F.max("last_date")).alias("days"),
    )
    return summary.select(F.inline("hours"), "days").select(
        format_hour("pickup_hour").alias("hour_of_day"),
        F.expr("trips / days AS average_trips"),
    )


def build_all_reports(
    cleaned_trips: DataFrame, zone_cells: DataFrame, rules: TripRules = DEFAULT_RULES
) -> dict[int, DataFrame]:
    """Build all seven reports from a single scan of the trips, keyed by report number.

    The scan aggregates over two grouping sets: distance bin and hour, and pickup and dropoff place.
    The resulting summary scales with the lookup rather than the trip count, and is the only data
    shuffled and checkpointed for the reports.
    """
    summary = checkpoint(_aggregate_for_reports(cleaned_trips, zone_cells, rules))
    by_hour = summary.filter("is_reportable AND pickup_hour IS NOT NULL")
    by_place_pair = summary.filter("is_reportable AND pickup_zone IS NOT NULL")
    return {
        1: fare_by_distance_bin(summary.filter("is_first_row")),
        2: count_pickups_by(by_place_pair, "zone"),
        3: count_pickups_by(by_place_pair, "borough"),
        4: dropoff_stats_by(by_place_pair, "zone"),
        5: dropoff_stats_by(by_place_pair, "borough"),
        6: top_dropoffs(by_place_pair),
        7: _compute_hourly_averages(by_hour, "earliest", "latest"),
    }


def _aggregate_for_reports(
    cleaned_trips: DataFrame, zone_cells: DataFrame, rules: TripRules
) -> DataFrame:
    # Grouping by two numeric IDs is much faster than by four names, so join the names afterwards.
    place_ids, place_names = geocoding.assign_place_ids(zone_cells)
    # Report 1 is defined before geocoding, so it counts only a trip's first row after join fan-out.
    lookup_row_number = F.row_number().over(Window.partitionBy("cell").orderBy("place"))
    is_geocoded = F.expr("pickup_place IS NOT NULL AND dropoff_place IS NOT NULL")
    trips = geocoding.join_both_ends(
        cleaned_trips, place_ids.withColumn("listing", lookup_row_number), "left"
    )
    trips = trips.select(
        "*",
        F.expr("greatest(pickup_listing, dropoff_listing, 1) = 1 AS is_first_row"),
        (is_geocoded & cleaning.is_within_cap(rules)).alias("is_reportable"),
        *(tallies.key(cleaned_trips, name) for name in ("distance_bin", "pickup_hour")),
    )
    grouping_sets = [
        ["is_reportable", "is_first_row", "distance_bin", "pickup_hour"],
        ["is_reportable", "pickup_place", "dropoff_place"],
    ]
    keys = dict.fromkeys(
        name for grouping_set in grouping_sets for name in grouping_set
    )
    summary = trips.groupingSets(grouping_sets, *keys).agg(
        *tallies.get_measure_exprs(cleaned_trips),
        F.expr(f"min({PICKUP_TIME}) AS earliest"),
        F.expr(f"max({PICKUP_TIME}) AS latest"),
    )
    for end in geocoding.TRIP_ENDS:
        prefixed_names = place_names.toDF(
            *(f"{end}_{column}" for column in place_names.columns)
        )
        summary = summary.join(prefixed_names, f"{end}_place", "left")
    return summary
