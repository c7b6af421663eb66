"""Jobs that ingest raw data and produce clean, geocoded trips."""

import logging

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.cells import to_cell_key
from kerbside.operators import cleaning, geocoding, sketches
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sinks import files
from kerbside.sources import csv_inputs
from kerbside.sources.schemas import CORE_COLUMNS, PICKUP_TIME
from kerbside.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def load_erasure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the taxi id on each line of the new erasure files. Malformed ids become null."""
    lines = TripInputs(spark, data_dir).erasure_file_lines
    return csv_inputs.parse_erasure_lines(lines).select("file_name", "taxi_id")


def load_zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the new lookup files, converting each H3 index to the hex join key used by trips."""
    parsed = csv_inputs.parse_zone_lines(TripInputs(spark, data_dir).zone_file_lines)
    return parsed.select(
        "file_name", "zone", "borough", to_cell_key("h3_index").alias("h3_index_hex")
    )


def load_text_time_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Parse string pickup times into timestamps and filter the trips to the reporting period.

    String comparison would sort 7:05 after 12:00. The number of unparseable times is logged.
    """
    trips = cleaning.parse_pickup_times(TripInputs(spark, data_dir).text_time_trips)
    invalid_count = trips.filter(f"{PICKUP_TIME} IS NULL").count()
    level = logging.WARNING if invalid_count else logging.INFO
    log.log(
        level, "%d rows have an unreadable pickup time and are left out", invalid_count
    )
    return cleaning.filter_in_period(trips, rules).select(*CORE_COLUMNS)


def clean_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return trips in the reporting period with a positive distance, excluding erased taxis."""
    return TripInputs(spark, data_dir, rules).cleaned().select(*CORE_COLUMNS)


def geocode_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pickup and dropoff zone and borough to every trip, with nulls for unmatched cells."""
    inputs = TripInputs(spark, data_dir)
    geocoded = geocoding.geocode(inputs.trips, inputs.zone_cells)
    return geocoded.select(*CORE_COLUMNS, *geocoding.PLACE_COLUMNS)


def geocoded_trips_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the trips used in reports 2 to 7, without taxi ids and cells, for further analysis."""
    trips = (
        TripInputs(spark, data_dir, rules)
        .reportable()
        .select(*geocoding.GEOCODED_COLUMNS)
    )
    return files.publish_table(
        trips, f"{resolve_output_folder(spark, output_dir)}/geocoded_trips"
    )


def sample_trip_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of the trips, including invalid ones, for testing jobs.

    Erased taxis are excluded. The sample keeps all columns and is written as ``trips.parquet``, so
    it is a drop-in replacement for the full table.
    """
    sample = sketches.sample_by_hash(
        TripInputs(spark, data_dir).retained(), fraction, seed
    )
    stored_sample = files.publish_table(
        sample, f"{resolve_output_folder(spark, output_dir)}/trips.parquet"
    )
    return stored_sample.select(*CORE_COLUMNS)
