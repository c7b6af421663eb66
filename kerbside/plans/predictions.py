"""Jobs that fit models.

Predictive models train on all but the last week of the period, which is held out so that their
predictions can be compared with actual values.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.models import (
    demand_forecast,
    destinations,
    duration,
    meter_anomalies,
    tariff,
    zone_clusters,
)
from kerbside.operators import cleaning, tallies
from kerbside.plans.inputs import TripInputs
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import PICKUP_TIME
from kerbside.workspace import checkpoint

HOLDOUT_PERIOD = timedelta(days=7)


def fare_model_by_borough(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Fit a base fare and a price per mile for each pickup borough."""
    return tariff.fit_by_borough(TripInputs(spark, data_dir, rules).reportable())


def trip_duration_model(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return predicted and actual trip durations for the holdout week."""
    trips = cleaning.with_valid_duration(TripInputs(spark, data_dir, rules).capped())
    model = duration.DurationModel.fit(trips.filter(~_is_holdout(rules)))
    return model.predict(trips.filter(_is_holdout(rules))).select(
        "taxi_id", PICKUP_TIME, "trip_distance", "actual_minutes", "predicted_minutes"
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the holdout week."""
    trips = TripInputs(spark, data_dir, rules).reportable()
    return demand_forecast.forecast(
        trips, _get_holdout_start_date(rules), HOLDOUT_PERIOD.days
    )


def dropoff_zone_prediction(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Predict the top five dropoff zones for each pickup zone and hour in the holdout week."""
    reportable_trips = TripInputs(spark, data_dir, rules).reportable()
    trips = reportable_trips.withColumn("held_out", _is_holdout(rules))
    counts = checkpoint(
        tallies.count_by(
            trips, "held_out", "pickup_zone", "pickup_hour", "dropoff_zone"
        )
    )
    return destinations.predict_top_dropoffs(
        counts.filter("NOT held_out"), counts.filter("held_out")
    )


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Group zones into four clusters by hourly demand profile."""
    return zone_clusters.cluster_zones(TripInputs(spark, data_dir, rules).reportable())


def meter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank taxis by their rate of anomalous meter readings relative to the fleet."""
    inputs = TripInputs(spark, data_dir)
    return meter_anomalies.score_meters(inputs.retained(), inputs.zone_cells)


def _get_holdout_start_date(rules: TripRules) -> date:
    return rules.period_end.date() - HOLDOUT_PERIOD


def _is_holdout(rules: TripRules) -> Column:
    return F.col(PICKUP_TIME) >= timestamp_ntz_literal(
        datetime.combine(_get_holdout_start_date(rules), time())
    )
