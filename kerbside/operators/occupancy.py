"""Count concurrent trips with a sweep line over pickup and dropoff events.

A pickup increments the count and a dropoff decrements it. Trips may be skewed towards one borough,
so the running count is never computed over all of a borough's events in one task. Instead, each
interval is summarized by its net change (``net``) and peak increase (``rise``), which are merged
from timestamps to slices of a few seconds, then to hours, and finally across the whole period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import microseconds_between, timestamp_ntz_literal
from kerbside.operators.demand import generate_period_hours
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import DROPOFF_TIME, PICKUP_TIME
from kerbside.workspace import checkpoint

_SLICE_MICROSECONDS = 10_000_000
_HOUR_MICROSECONDS = 3_600_000_000


def compute_hourly_occupancy(
    trips: DataFrame, rules: TripRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``peak_trips`` and ``occupied_hours`` per pickup borough and hour of the period.

    A trip is active from pickup (inclusive) to dropoff (exclusive), with no limit on duration.
    Trips without a positive duration are ignored.
    """
    origin = timestamp_ntz_literal(
        rules.period_start.replace(minute=0, second=0, microsecond=0)
    )
    start = F.col(PICKUP_TIME)
    end = F.least(DROPOFF_TIME, timestamp_ntz_literal(rules.period_end))
    events = (
        microseconds_between(origin, start),
        1,
        microseconds_between(origin, end),
        -1,
    )
    micros_to_hour_end = (
        f"CAST({_HOUR_MICROSECONDS} - time % {_HOUR_MICROSECONDS} AS DECIMAL(10))"
    )
    deltas = (
        trips.filter(F.col(DROPOFF_TIME) > start)
        .select("pickup_borough", F.stack(*map(F.lit, (2, *events))))
        .toDF("borough", "time", "step")
        .groupBy("borough", "time")
        .agg(F.sum("step").alias("net"))
        .selectExpr("*", "net AS rise", f"net * {micros_to_hour_end} AS microseconds")
    )
    hourly_deltas = checkpoint(
        _merge_intervals(
            _merge_intervals(deltas, _SLICE_MICROSECONDS), _HOUR_MICROSECONDS
        )
    )

    borough_hour_grid = (
        generate_period_hours(trips.sparkSession, rules)
        .withColumn("time", microseconds_between(origin, F.col("hour_start")))
        .withColumn("boroughs", hourly_deltas.agg(F.collect_set("borough")).scalar())
        .withColumn("borough", F.explode("boroughs"))
    )
    opening_count = F.sum("net").over(
        Window.partitionBy("borough").orderBy("time")
    ) - F.col("net")
    occupied_micros = opening_count.cast("decimal(19)") * _HOUR_MICROSECONDS + F.col(
        "microseconds"
    )
    return (
        borough_hour_grid.join(hourly_deltas, ["borough", "time"], "left")
        .fillna(0, ["net", "rise", "microseconds"])
        .select(
            "borough",
            "hour_start",
            (opening_count + F.col("rise")).alias("peak_trips"),
            (occupied_micros.cast("double") / _HOUR_MICROSECONDS).alias(
                "occupied_hours"
            ),
        )
    )


def _merge_intervals(intervals: DataFrame, bucket_micros: int) -> DataFrame:
    """Merge intervals, each starting at its ``time``, into buckets of length ``bucket_micros``.

    A bucket's opening count holds until its first event, so ``rise`` is at least 0 unless an
    event falls exactly on the start of the bucket.
    """
    bucket_window = Window.partitionBy("borough", "start").orderBy("time")
    return (
        intervals.withColumn("start", F.col("time") - F.col("time") % bucket_micros)
        .withColumn("reached", F.sum("net").over(bucket_window) + F.expr("rise - net"))
        .groupBy("borough", "start")
        .agg(
            F.expr("sum(net) AS net"),
            F.expr(
                "if(min(time) = start, max(reached), greatest(max(reached), 0)) AS rise"
            ),
            F.expr("sum(microseconds) AS microseconds"),
        )
        .withColumnRenamed("start", "time")
    )
