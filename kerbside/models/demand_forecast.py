"""Forecast hourly pickups per zone.

A forecast is the product of three terms: the zone's pickups on a normal day, the hour's share of
those pickups, and a citywide factor for that hour and weekday. Hourly shares of low-volume zones
are shrunk towards the citywide profile. Outage days are not counted as normal days.
"""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import DAYS_PER_WEEK, HOURS_PER_DAY, hour_start
from kerbside.functions.expressions import constants
from kerbside.operators import demand, tallies
from kerbside.workspace import checkpoint

# Prior strength: the pickup count at which the zone and citywide profiles have equal weight.
HOURLY_PROFILE_PRIOR_PICKUPS = 50

# Days below this fraction of the median daily trip count are treated as outages.
OUTAGE_SHARE = 0.25


@dataclass(frozen=True)
class CityPattern:
    """Citywide seasonality. ``days`` is the effective history length in normal-volume days."""

    days: float
    hour_shares: np.ndarray
    weekday_factors: np.ndarray

    @classmethod
    def fit(cls, history: DataFrame) -> "CityPattern":
        """Fit to ``trips`` by ``pickup_date`` and ``pickup_hour``, collecting 24 counts per day."""
        counts_by_date: dict[date, np.ndarray] = {}
        city_counts = history.groupBy("pickup_date", "pickup_hour").sum("trips")
        for day, hour, trips in sorted(city_counts.collect()):
            counts_by_date.setdefault(day, np.zeros(HOURS_PER_DAY))[hour] = trips
        if not counts_by_date:
            return cls(
                1.0, np.zeros(HOURS_PER_DAY), np.ones((DAYS_PER_WEEK, HOURS_PER_DAY))
            )
        counts = np.array(list(counts_by_date.values()))
        weekdays = np.array([day.weekday() for day in counts_by_date])
        daily_totals = counts.sum(axis=1)
        is_normal_day = daily_totals >= OUTAGE_SHARE * np.median(daily_totals)
        return cls(
            days=daily_totals.sum() / daily_totals[is_normal_day].mean(),
            hour_shares=counts.sum(axis=0) / daily_totals.sum(),
            weekday_factors=_estimate_weekday_factors(
                counts[is_normal_day], weekdays[is_normal_day]
            ),
        )


def forecast(
    reportable_trips: DataFrame, start_date: date, horizon_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, training only on earlier trips.

    Returns one row per hour for each zone with history, including any actual pickups.
    """
    hourly_counts = checkpoint(
        tallies.count_by(reportable_trips, "pickup_zone", "pickup_date", "pickup_hour")
    )
    history = hourly_counts.filter(F.col("pickup_date") < F.lit(start_date))
    city_pattern = CityPattern.fit(history)

    day = F.col("pickup_date")
    hour = F.col("pickup_hour")
    pickups = F.col("pickups")
    forecast_grid = (
        demand.build_hourly_profiles(history)
        .selectExpr("zone", "pickups", "posexplode(by_hour) AS (pickup_hour, in_hour)")
        .selectExpr("*", f"explode(sequence(0, {horizon_days - 1})) AS days_ahead")
        .withColumn("pickup_date", F.date_add(F.lit(start_date), "days_ahead"))
    )
    prior = constants(city_pattern.hour_shares * HOURLY_PROFILE_PRIOR_PICKUPS)[hour]
    share = (F.col("in_hour") + prior) / (pickups + HOURLY_PROFILE_PRIOR_PICKUPS)
    factor = constants(city_pattern.weekday_factors.ravel())[
        F.weekday(day) * HOURS_PER_DAY + hour
    ]
    actuals = hourly_counts.withColumnRenamed("pickup_zone", "zone")
    return forecast_grid.join(
        actuals, ["zone", "pickup_date", "pickup_hour"], "left"
    ).select(
        "zone",
        hour_start(day, hour).alias("hour_start"),
        F.expr("coalesce(trips, 0) AS actual_pickups"),
        (pickups / float(city_pattern.days) * share * factor).alias("forecast_pickups"),
    )


def _estimate_weekday_factors(counts: np.ndarray, weekdays: np.ndarray) -> np.ndarray:
    """Estimate demand by weekday and hour, relative to the same hour of an average day.

    A few weeks of history give few samples per weekday, so the ratios are shrunk towards 1
    according to the ratio of within-weekday to between-weekday variance.
    """
    hour_means = counts.mean(axis=0)
    ratios = np.divide(
        counts, hour_means, out=np.ones_like(counts), where=hour_means > 0
    )
    factors = np.ones((DAYS_PER_WEEK, HOURS_PER_DAY))
    observed_weekdays = np.unique(weekdays)
    if not 1 < len(observed_weekdays) < len(weekdays):
        return factors
    for weekday in observed_weekdays:
        factors[weekday] = ratios[weekdays == weekday].mean(axis=0)
    between_var = (hour_means * (factors[weekdays] - 1) ** 2).sum() / (
        len(observed_weekdays) - 1
    )
    within_var = (hour_means * (ratios - factors[weekdays]) ** 2).sum() / (
        len(weekdays) - len(observed_weekdays)
    )
    weight = 1 - within_var / between_var if between_var > within_var else 0.0
    return 1 + weight * (factors - 1)
