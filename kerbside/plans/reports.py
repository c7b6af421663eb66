"""Jobs that each publish one standard report as a single CSV file.

``report_job`` builds all seven from one scan; use these jobs when only one report is needed.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import insights
from kerbside.plans.inputs import TripInputs
from kerbside.plans.report_job import REPORT_SPECS
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.workspace import resolve_output_folder


def fare_by_distance_bin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 1: trip count and average fare per mile bin, before the distance cap and geocoding."""
    cleaned = TripInputs(spark, data_dir, rules).cleaned()
    return _publish(1, insights.fare_by_distance_bin(cleaned), output_dir)


def pickups_by_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 2: pickup count per zone."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return _publish(2, insights.count_pickups_by(trips, "zone"), output_dir)


def pickups_by_borough(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 3: pickup count per borough (the borough column is named ``zone``)."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return _publish(3, insights.count_pickups_by(trips, "borough"), output_dir)


def dropoff_stats_by_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 4: dropoff count, average fare and average distance per zone."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return _publish(4, insights.dropoff_stats_by(trips, "zone"), output_dir)


def dropoff_stats_by_borough(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 5: dropoff count, average fare and average distance per borough."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return _publish(5, insights.dropoff_stats_by(trips, "borough"), output_dir)


def top_dropoffs_per_pickup_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 6: top five dropoff zones per pickup zone."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return _publish(6, insights.top_dropoffs(trips), output_dir)


def average_trips_per_hour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Report 7: average pickup count per hour of day."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return _publish(7, insights.average_trips_per_hour(trips), output_dir)


def _publish(report_id: int, report: DataFrame, output_dir: str | None) -> DataFrame:
    spark = report.sparkSession
    spec = REPORT_SPECS[report_id]
    output_dir = resolve_output_folder(spark, output_dir)
    spec.write(report, output_dir)
    return spec.read(spark, output_dir)
