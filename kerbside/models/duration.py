"""Predict trip duration from distance, pickup time, and pickup and dropoff cells.

Log duration is modelled as a cubic polynomial in log distance, with one curve per hour and day type
(weekday or weekend), plus an effect for each endpoint's cell. The log scale makes traffic
multiplicative rather than additive, and keeps predictions robust to occasional traffic jams. Hours
and cells with few trips are shrunk towards the citywide curve.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import HOURS_PER_DAY
from kerbside.functions.expressions import constants
from kerbside.operators.cleaning import MAX_DURATION_MINUTES, MIN_DURATION_MINUTES
from kerbside.operators.joins import join_lookup
from kerbside.sources.schemas import DROPOFF_CELL, PICKUP_CELL, PICKUP_TIME
from kerbside.workspace import checkpoint

# Prior strength: the trip count at which a group's data and its prior have equal weight.
HOUR_PRIOR_TRIPS = 10
DAY_TYPE_PRIOR_TRIPS = 100
CELL_PRIOR_TRIPS = 50

_POLYNOMIAL_TERMS = 4
_LOG_DISTANCE = "ln(trip_distance + 0.25)"
_TIME_SLOT = f"hour({PICKUP_TIME}) * 2 + int(weekday({PICKUP_TIME}) >= 5)"


@dataclass(frozen=True)
class DurationModel:
    """Polynomial coefficients by hour, day type and power, and a table of per-cell effects."""

    curves: np.ndarray
    cell_effects: DataFrame
    cell_count: int

    @classmethod
    def fit(cls, training: DataFrame) -> "DurationModel":
        """Fit the model in two scans over cleaned trips that have ``actual_minutes``."""
        trips = training.selectExpr("*", "ln(actual_minutes) AS y")
        curves = _fit_curves(trips)
        residuals = trips.withColumn("residual", F.col("y") - _evaluate_curves(curves))
        cell_residuals = residuals.selectExpr(
            "residual", f"stack(2, {PICKUP_CELL}, {DROPOFF_CELL}) AS cell"
        )
        # Attribute half of each trip's residual to its pickup cell and half to its dropoff cell.
        effect = F.expr(
            f"sum(residual) / (count(*) + {CELL_PRIOR_TRIPS}) / 2 AS effect"
        )
        cell_effects = checkpoint(cell_residuals.groupBy("cell").agg(effect))
        return cls(curves, cell_effects, cell_effects.count())

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to cleaned trips. Unseen cells have zero effect."""
        enriched = trips
        for cell_col, effect_col in (
            (PICKUP_CELL, "pickup_effect"),
            (DROPOFF_CELL, "dropoff_effect"),
        ):
            effects = self.cell_effects.toDF(cell_col, effect_col)
            enriched = join_lookup(
                enriched, effects, cell_col, "left", lookup_rows=self.cell_count
            )
        correction = F.expr("coalesce(pickup_effect, 0) + coalesce(dropoff_effect, 0)")
        minutes = F.exp(_evaluate_curves(self.curves) + correction)
        clamped = F.greatest(
            F.least(minutes, F.lit(MAX_DURATION_MINUTES)), F.lit(MIN_DURATION_MINUTES)
        )
        return enriched.select(*trips.columns, clamped.alias("predicted_minutes"))


def _fit_curves(trips: DataFrame) -> np.ndarray:
    """Solve the normal equations for all 48 time slots from aggregated power sums."""
    powers = [
        " * ".join(["1D"] + ["x"] * power) for power in range(2 * _POLYNOMIAL_TERMS - 1)
    ]
    power_sums = (
        trips.selectExpr(f"{_TIME_SLOT} AS slot", f"{_LOG_DISTANCE} AS x", "y")
        .groupBy("slot")
        .agg(
            F.array(*(F.expr(f"sum({power})") for power in powers)),
            F.array(
                *(F.expr(f"sum(y * {power})") for power in powers[:_POLYNOMIAL_TERMS])
            ),
        )
    )
    gram = np.zeros((HOURS_PER_DAY, 2, _POLYNOMIAL_TERMS, _POLYNOMIAL_TERMS))
    target = np.zeros((HOURS_PER_DAY, 2, _POLYNOMIAL_TERMS))
    for slot, x_sums, y_sums in power_sums.collect():
        gram[divmod(slot, 2)] = [
            x_sums[row : row + _POLYNOMIAL_TERMS] for row in range(_POLYNOMIAL_TERMS)
        ]
        target[divmod(slot, 2)] = y_sums

    city_gram = gram.sum(axis=(0, 1))
    mean_gram = city_gram / max(city_gram[0, 0], 1)

    def solve_with_prior(group_gram, group_target, prior_curve, prior_trips):
        prior_gram = prior_trips * mean_gram
        return np.linalg.lstsq(
            group_gram + prior_gram,
            group_target + prior_gram @ prior_curve,
            rcond=1e-10,
        )[0]

    city_curve = solve_with_prior(
        city_gram, target.sum(axis=(0, 1)), np.zeros(_POLYNOMIAL_TERMS), 0
    )
    curves = np.zeros_like(target)
    for hour in range(HOURS_PER_DAY):
        hour_curve = solve_with_prior(
            gram[hour].sum(axis=0),
            target[hour].sum(axis=0),
            city_curve,
            HOUR_PRIOR_TRIPS,
        )
        for is_weekend in (0, 1):
            slot = hour, is_weekend
            curves[slot] = solve_with_prior(
                gram[slot], target[slot], hour_curve, DAY_TYPE_PRIOR_TRIPS
            )
    return curves


def _evaluate_curves(curves: np.ndarray) -> Column:
    slot = F.expr(_TIME_SLOT)
    x = F.expr(_LOG_DISTANCE)
    value = F.lit(0.0)
    for power in reversed(range(_POLYNOMIAL_TERMS)):
        value = value * x + constants(curves[..., power].ravel())[slot]
    return value
