"""Jobs that apply each rule of the report job in isolation, to inspect its effect on the data."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cleaning, geocoding, insights
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import CORE_COLUMNS


def trips_in_period(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips picked up in the reporting period."""
    return cleaning.filter_in_period(TripInputs(spark, data_dir).trips, rules).select(
        *CORE_COLUMNS
    )


def trips_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a positive distance."""
    return cleaning.filter_positive_distance(TripInputs(spark, data_dir).trips).select(
        *CORE_COLUMNS
    )


def trips_within_cap(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips whose distance doesn't exceed the cap."""
    return cleaning.filter_within_cap(TripInputs(spark, data_dir).trips, rules).select(
        *CORE_COLUMNS
    )


def trips_without_erased_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude trips of taxis on the erasure list, without applying data quality filters."""
    return TripInputs(spark, data_dir).retained().select(*CORE_COLUMNS)


def zone_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone lookup with each cell normalized to its hex join key."""
    lookup = geocoding.normalize_lookup(TripInputs(spark, data_dir).zone_cells)
    return lookup.selectExpr("zone", "borough", "cell AS h3_index_hex")


def geocode_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup zone and borough to every trip, with nulls for unmatched cells."""
    return _geocode_end(TripInputs(spark, data_dir), "pickup")


def geocode_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the dropoff zone and borough to every trip, with nulls for unmatched cells."""
    return _geocode_end(TripInputs(spark, data_dir), "dropoff")


def fully_geocoded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with a zone and borough for both pickup and dropoff."""
    data = TripInputs(spark, data_dir)
    geocoded = geocoding.filter_geocoded(geocoding.geocode(data.trips, data.zone_cells))
    return geocoded.select(*CORE_COLUMNS, *geocoding.PLACE_COLUMNS)


def calendar_days(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return the reported pickup date range and the day count that hourly averages divide by."""
    return insights.calendar_span(TripInputs(spark, data_dir, rules).reportable())


def _geocode_end(data: TripInputs, trip_end: str) -> DataFrame:
    geocoded = geocoding.geocode_end(data.trips, data.zone_cells, trip_end)
    return geocoded.select(*CORE_COLUMNS, f"{trip_end}_zone", f"{trip_end}_borough")
