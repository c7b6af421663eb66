"""Additive trip measures: counts and sums that can be re-aggregated without loss.

Averages are not additive, but their underlying sums and counts are. These helpers accept either
individual or pre-aggregated trips, so one report definition works for raw trips, the batch job's
single-scan summary and incrementally maintained tables.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbside.functions.numbers import distance_bin
from kerbside.sources.schemas import PICKUP_TIME

MEASURES = {
    "tallied_trips": "count(*)",
    "tallied_fares": "count(fare_amount)",
    "fare_sum": "sum(fare_amount)",
    "distance_sum": "sum(trip_distance)",
}

_DERIVED_KEYS = {
    "distance_bin": lambda: distance_bin(F.col("trip_distance")),
    "pickup_date": lambda: F.to_date(PICKUP_TIME),
    "pickup_hour": lambda: F.hour(PICKUP_TIME),
}


def key(df: DataFrame, name: str) -> Column:
    """Return a column, deriving ``distance_bin``, ``pickup_date`` or ``pickup_hour`` if absent."""
    if name in _DERIVED_KEYS and name not in df.columns:
        return _DERIVED_KEYS[name]().alias(name)
    return F.col(name)


def group_by(df: DataFrame, *keys: str) -> GroupedData:
    """Group individual or pre-aggregated trips by ``keys``, resolving each with ``key``."""
    return df.groupBy(*(key(df, name) for name in keys))


def get_measure_exprs(df: DataFrame) -> list[Column]:
    """Return the aggregate expressions that compute ``MEASURES`` over ``df``."""
    return [F.expr(f"{_get_total_expr(df, name)} AS {name}") for name in MEASURES]


def aggregate_trips(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate individual or pre-aggregated trips into ``MEASURES`` by ``keys``."""
    return group_by(df, *keys).agg(*get_measure_exprs(df))


def trip_count(df: DataFrame) -> Column:
    """Return an aggregate expression for the trip count, including trips with a null fare."""
    return F.expr(_get_total_expr(df, "tallied_trips"))


def count_by(df: DataFrame, *keys: str, name: str = "trips") -> DataFrame:
    """Count trips per combination of ``keys``."""
    return group_by(df, *keys).agg(trip_count(df).alias(name))


def average_fare(df: DataFrame) -> Column:
    """Return an aggregate expression for the mean of non-null fares, null if there are none."""
    return F.expr(
        f"try_divide({_get_total_expr(df, 'fare_sum')}, {_get_total_expr(df, 'tallied_fares')})"
    )


def average_distance(df: DataFrame) -> Column:
    """Return the mean distance aggregate. Pre-aggregated trips are cleaned, so none lack one."""
    if _is_preaggregated(df):
        return F.expr("try_divide(sum(distance_sum), sum(tallied_trips))")
    return F.avg("trip_distance")


def _is_preaggregated(df: DataFrame) -> bool:
    return "tallied_trips" in df.columns


def _get_total_expr(df: DataFrame, measure: str) -> str:
    return f"sum({measure})" if _is_preaggregated(df) else MEASURES[measure]
