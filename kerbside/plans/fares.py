"""Fare and distance analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import fares
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sinks import files
from kerbside.workspace import resolve_output_folder


def fare_per_mile_by_bin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the fare per mile by distance bin, which drops sharply for faulty meter distances."""
    report = fares.fare_per_mile(TripInputs(spark, data_dir, rules).cleaned())
    path = f"{resolve_output_folder(spark, output_dir)}/insight_1_ratio"
    return files.publish_report(report, path, order_by=["trip_distance"])


def choose_distance_cap(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest a value for the distance cap, and count the trips that it would remove."""
    return fares.suggest_distance_cap(TripInputs(spark, data_dir, rules).cleaned())


def fare_outlier_trips(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """List the trips that cost over twice or under half the median fare for their distance."""
    return fares.fare_outliers(TripInputs(spark, data_dir, rules).cleaned(), rules)


def fare_quartiles_by_zone(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact fare quartiles per dropoff zone, which are robust to outliers."""
    return fares.fare_quartiles(TripInputs(spark, data_dir, rules).reportable())


def clipped_fare_by_distance_bin(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the average fare per one-mile distance bin after sigma clipping outliers."""
    return fares.sigma_clip_fares(TripInputs(spark, data_dir, rules).cleaned(), rules)


def payments_by_borough(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize total revenue and tips, not just fares, by pickup borough and payment type."""
    return fares.summarize_payments(TripInputs(spark, data_dir, rules).reportable())
