"""Approximate aggregation jobs that trade a small, known error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import sketches
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sinks import files
from kerbside.workspace import resolve_output_folder


def approx_taxis_per_zone(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the number of distinct taxis per zone."""
    return sketches.estimate_taxis_per_zone(
        TripInputs(spark, data_dir, rules).reportable()
    )


def approx_rolling_active_taxis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: TripRules = DEFAULT_RULES,
) -> DataFrame:
    """Write daily sketches of taxi ids and use them to estimate daily and weekly active taxis."""
    daily_sketches = sketches.daily_fleet_sketches(
        TripInputs(spark, data_dir, rules).cleaned()
    )
    stored_sketches = files.publish_table(
        daily_sketches,
        f"{resolve_output_folder(spark, output_dir)}/daily_fleet_sketches",
    )
    return sketches.estimate_active_taxis(stored_sketches)


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and upper quantiles of trip distance, before applying the cap."""
    return sketches.estimate_distance_quantiles(
        TripInputs(spark, data_dir, rules).cleaned()
    )


def approx_frequent_cell_pairs(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Find the cell-to-cell routes that account for at least 0.03% of all trips."""
    return sketches.find_frequent_routes(TripInputs(spark, data_dir, rules).capped())
