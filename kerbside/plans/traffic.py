"""Jobs that analyze trip demand, traffic flows and fleet utilization."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import demand, fleet, flows, insights, occupancy
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules


def trips_by_zone_pair(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count trips for each observed pair of pickup and dropoff zones."""
    return insights.trips_by_zone_pair(TripInputs(spark, data_dir, rules).reportable())


def dropoff_stats_rollup(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up dropoff statistics by zone, borough and city, with shares of the parent level."""
    return flows.dropoff_rollup(TripInputs(spark, data_dir, rules).reportable())


def borough_flow_matrix(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute trip count, share and average fare per borough pair, including empty pairs."""
    return flows.borough_matrix(TripInputs(spark, data_dir, rules).reportable())


def zone_net_flow_by_hour(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, showing taxi surpluses and shortages."""
    return flows.net_flow_by_hour(TripInputs(spark, data_dir, rules).reportable())


def trips_per_date_hour(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count trips for every hour of the covered dates; zero counts reveal outages."""
    return demand.trips_per_date_hour(TripInputs(spark, data_dir, rules).reportable())


def peak_hours_per_zone(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return each zone's three busiest hours of the day."""
    return demand.peak_hours(TripInputs(spark, data_dir, rules).reportable())


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute average trips per borough, day of week and hour, to compare weekdays and weekends."""
    return demand.weekday_hour_profile(TripInputs(spark, data_dir, rules).reportable())


def zone_daily_trend(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily pickups per zone with a 7-day moving average and week-over-week comparison."""
    return demand.daily_trend(TripInputs(spark, data_dir, rules).reportable())


def taxi_shifts(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize each taxi's trips into shifts, splitting on gaps of more than three hours."""
    return fleet.sessionize_shifts(TripInputs(spark, data_dir, rules).capped())


def empty_moves_between_zones(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Count deadhead trips (empty moves between fares) per zone pair, with their idle time."""
    data = TripInputs(spark, data_dir, rules)
    return fleet.summarize_deadhead_trips(data.capped(), data.zone_cells)


def zone_pair_travel_times(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute typical and upper-percentile travel times per zone pair."""
    return flows.travel_times(TripInputs(spark, data_dir, rules).reportable())


def fleet_occupancy(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute peak concurrent trips and occupied time per borough and hour."""
    return occupancy.compute_hourly_occupancy(
        TripInputs(spark, data_dir, rules).reportable(), rules
    )
