"""Estimate the tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_by_borough(reportable_trips: DataFrame) -> DataFrame:
    """Fit a linear regression of fare on distance per pickup borough, using positive fares only.

    Coefficients are null if a borough's distance is constant, and ``r_squared`` is null if either
    its distance or its fare is constant.
    """
    # Comparing min and max is exact, whereas rounding error can make a zero variance nonzero.
    distances_vary = F.expr("min(trip_distance) < max(trip_distance)")
    fares_vary = F.expr("min(fare_amount) < max(fare_amount)")
    regression_cols = ("fare_amount", "trip_distance")
    return (
        reportable_trips.filter("fare_amount > 0")
        .groupBy(F.col("pickup_borough").alias("borough"))
        .agg(
            F.expr("count(*) AS number_of_trips"),
            F.when(distances_vary, F.regr_intercept(*regression_cols)).alias(
                "base_fare"
            ),
            F.when(distances_vary, F.regr_slope(*regression_cols)).alias(
                "fare_per_mile"
            ),
            F.when(distances_vary & fares_vary, F.regr_r2(*regression_cols)).alias(
                "r_squared"
            ),
        )
    )
