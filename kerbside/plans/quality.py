"""Jobs that check input data quality and measure its impact on the reports."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import comparison, demand, fleet, lookup_quality, trip_quality
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sinks import files
from kerbside.sources.tables import TRIP_FILE_PATTERN, read_trips
from kerbside.workspace import resolve_output_folder


def profile_trip_files(
    spark: SparkSession, data_dir: str, pattern: str = TRIP_FILE_PATTERN
) -> DataFrame:
    """Validate the matching trip files' schema and get null and distinct counts per core column."""
    return trip_quality.profile_columns(read_trips(spark, f"{data_dir}/{pattern}"))


def repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trips, which the reports overcount."""
    return trip_quality.find_duplicate_trips(TripInputs(spark, data_dir).trips)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows remaining after each stage, from raw to fully geocoded trips."""
    return trip_quality.cleaning_funnel(
        *TripInputs(spark, data_dir).report_inputs(), rules
    )


def quarantine_rejected_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine trips excluded from the zone reports for repair, with their rejection reason."""
    rejected = trip_quality.find_rejected_trips(
        *TripInputs(spark, data_dir).report_inputs(), rules
    )
    return files.publish_table(
        rejected, f"{resolve_output_folder(spark, output_dir)}/quarantine/trips"
    )


def zone_lookup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate and incomplete lookup cells, with the pickups and dropoffs they affect."""
    return lookup_quality.find_invalid_cells(
        *TripInputs(spark, data_dir).tables("zone_cells", "trips")
    )


def unmatched_cells(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """List the cells where otherwise valid trips fail to geocode, with the reason."""
    inputs = TripInputs(spark, data_dir, rules)
    return lookup_quality.find_unmatched_cells(inputs.capped(), inputs.zone_cells)


def corrected_pickups_by_zone(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the error in report 2 from duplicate trips or lookup rows and malformed cell keys."""
    inputs = TripInputs(spark, data_dir, rules)
    return trip_quality.corrected_pickups(inputs.capped(), inputs.zone_cells)


def resent_trips_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose occurrence count differs between the first delivery and a redelivery."""
    return comparison.diff_redelivery(
        *TripInputs(spark, data_dir).tables("trips", "resent_trips")
    )


def resent_days_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which redelivered dates differ from the first delivery and need reprocessing."""
    return comparison.summarize_redelivery_by_date(
        *TripInputs(spark, data_dir).tables("trips", "resent_trips")
    )


def arrival_delays_by_day(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize arrival delays per pickup date, to decide how long to wait for late data."""
    return trip_quality.compute_arrival_delays(
        TripInputs(spark, data_dir, rules).cleaned()
    )


def outage_periods(
    spark: SparkSession,
    data_dir: str,
    rules: TripRules = DEFAULT_RULES,
    threshold_ratio: float = demand.OUTAGE_THRESHOLD_RATIO,
) -> DataFrame:
    """Detect periods of consecutive hours with abnormally low trip volume."""
    return demand.detect_outages(
        TripInputs(spark, data_dir, rules).cleaned(), rules, threshold_ratio
    )


def overlapping_trips_by_taxi(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Find taxi ids with overlapping trips, which can indicate that several meters share an id."""
    return fleet.overlapping_trips(TripInputs(spark, data_dir, rules).capped())
