"""Trip demand over time.

The calendar span always runs from the first to the last pickup date citywide, including days with
no trips. Each function aggregates the trips into counts in a single scan and derives the span from
those counts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    DAYS_PER_WEEK,
    days_between_inclusive,
    interval_literal,
    format_hour,
    hour_start,
    iso_weekday,
    minutes_between,
    timestamp_ntz_literal,
)
from kerbside.operators import tallies
from kerbside.operators.insights import calendar_span
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.workspace import checkpoint

OUTAGE_THRESHOLD_RATIO = 0.1


def span_dates(df: DataFrame) -> Column:
    """Return a scalar subquery for the array of all dates in the calendar span of ``df``."""
    return calendar_span(df).selectExpr("sequence(first_date, last_date)").scalar()


def trips_per_date_hour(reportable: DataFrame) -> DataFrame:
    """Count trips for every date and hour in the calendar span, zero-filling empty hours."""
    counts = checkpoint(tallies.count_by(reportable, "pickup_date", "pickup_hour"))
    hour_spine = (
        calendar_span(counts)
        .selectExpr(
            "explode(sequence(first_date, last_date)) AS pickup_date", "days_count"
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS pickup_hour")
    )
    return hour_spine.join(counts, ["pickup_date", "pickup_hour"], "left").select(
        "pickup_date",
        format_hour("pickup_hour").alias("hour_of_day"),
        F.expr("coalesce(trips, 0) AS number_of_trips"),
        "days_count",
    )


def generate_period_hours(spark: SparkSession, rules: TripRules) -> DataFrame:
    """Generate a row per hour of the period, with ``hour_start`` and the fraction ``covered``."""
    first_hour = timestamp_ntz_literal(
        rules.period_start.replace(minute=0, second=0, microsecond=0)
    )
    num_hours = (rules.period_end - rules.period_start) // timedelta(hours=1) + 2
    start = first_hour + F.make_dt_interval(hours=F.col("id").cast("int"))
    overlap_start = F.greatest(start, timestamp_ntz_literal(rules.period_start))
    overlap_end = F.least(
        start + interval_literal(timedelta(hours=1)),
        timestamp_ntz_literal(rules.period_end),
    )
    return (
        spark.range(num_hours, numPartitions=1)
        .select(
            start.alias("hour_start"),
            (minutes_between(overlap_start, overlap_end) / 60).alias("covered"),
        )
        .filter("covered > 0")
    )


def detect_outages(
    trips: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    threshold_ratio: float = OUTAGE_THRESHOLD_RATIO,
) -> DataFrame:
    """Find runs of hours in the period, each with at most ``threshold_ratio`` of baseline trips.

    The baseline is the median for that hour of day across days when recording worked, meaning days
    with more than ``threshold_ratio`` of the average daily trips. Every run with a shortfall is
    returned. A run is ``beyond_chance`` if random arrivals would produce a drop that large in
    fewer than 1% of such periods.
    """
    counts = tallies.count_by(trips, "pickup_date", "pickup_hour").select(
        hour_start(F.col("pickup_date"), F.col("pickup_hour")).alias("hour_start"),
        "trips",
    )
    hours = checkpoint(
        generate_period_hours(trips.sparkSession, rules)
        .join(counts, "hour_start", "left")
        .fillna(0, ["trips"])
        .withColumn(
            "day_trips",
            F.sum("trips").over(Window.partitionBy(F.to_date("hour_start"))),
        )
    )
    num_hours, avg_daily_trips = hours.agg(
        F.count("*"), F.zeroifnull(F.avg("day_trips"))
    ).first()
    valid_hourly_rate = F.when(
        F.col("day_trips") > threshold_ratio * avg_daily_trips,
        F.expr("trips / covered"),
    )
    baseline = F.median(valid_hourly_rate).over(
        Window.partitionBy(F.hour("hour_start"))
    )
    # Log of the Chernoff bound on the probability of observing this few trips.
    log_probability = F.expr(
        "recorded_trips - usual_trips"
        " + recorded_trips * coalesce(ln(try_divide(usual_trips, recorded_trips)), 0)"
    )
    return (
        hours.withColumn("usual", F.zeroifnull(baseline) * F.col("covered"))
        .filter(F.col("trips") <= F.col("usual") * threshold_ratio)
        .groupBy(F.session_window("hour_start", "1 hour").alias("run"))
        .agg(
            F.expr("count(*) AS hours"),
            F.expr("sum(trips) AS recorded_trips"),
            F.expr("sum(usual) AS usual_trips"),
        )
        .filter("usual_trips > 0")
        .select(
            F.col("run.start").alias("outage_start"),
            F.col("run.end").alias("outage_end"),
            "hours",
            "recorded_trips",
            "usual_trips",
            (F.exp(log_probability) * num_hours < 0.01).alias("beyond_chance"),
        )
    )


def peak_hours(reportable: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pickup zone's ``top_n`` busiest hours of the day; ties go to the earlier hour."""
    pickup_date = tallies.key(reportable, "pickup_date")
    counts = checkpoint(
        tallies.group_by(reportable, "pickup_zone", "pickup_hour").agg(
            tallies.trip_count(reportable).alias("trips"),
            F.min(pickup_date).alias("first_date"),
            F.max(pickup_date).alias("last_date"),
        )
    )
    num_days = counts.select(
        days_between_inclusive(F.min("first_date"), F.max("last_date"))
    ).scalar()
    zone_window = Window.partitionBy("pickup_zone")
    trips = F.col("trips")
    return counts.select(
        F.col("pickup_zone").alias("zone"),
        format_hour("pickup_hour").alias("hour_of_day"),
        F.row_number()
        .over(zone_window.orderBy(trips.desc(), "pickup_hour"))
        .alias("rank"),
        trips.alias("number_of_pickups"),
        (trips / num_days).alias("average_trips"),
        (trips / F.sum(trips).over(zone_window)).alias("share_of_zone"),
    ).filter(F.col("rank") <= top_n)


def weekday_hour_profile(reportable: DataFrame) -> DataFrame:
    """Average trips per pickup borough, weekday and hour over that weekday's dates in the span."""
    counts = checkpoint(
        tallies.count_by(reportable, "pickup_borough", "pickup_date", "pickup_hour")
    )
    return (
        counts.groupBy(
            F.col("pickup_borough").alias("borough"),
            iso_weekday("pickup_date").alias("weekday"),
            format_hour("pickup_hour").alias("hour_of_day"),
        )
        .agg(F.expr("sum(trips) AS trips"))
        .withColumn("span", span_dates(counts))
        .withColumn(
            "days_count",
            F.size(F.filter("span", lambda day: iso_weekday(day) == F.col("weekday"))),
        )
        .selectExpr(
            "borough",
            "weekday",
            "hour_of_day",
            "days_count",
            "trips / days_count AS average_trips",
        )
    )


def daily_trend(reportable: DataFrame) -> DataFrame:
    """Count daily pickups per zone, with a seven-day rolling average and week-over-week change."""
    counts = checkpoint(tallies.count_by(reportable, "pickup_zone", "pickup_date"))
    zones = (
        counts.select("pickup_zone").distinct().withColumn("span", span_dates(counts))
    )
    date_spine = zones.selectExpr("pickup_zone", "explode(span) AS pickup_date")
    pickups = F.expr("coalesce(trips, 0)")
    zone_window = Window.partitionBy("pickup_zone").orderBy("pickup_date")
    return date_spine.join(counts, ["pickup_zone", "pickup_date"], "left").select(
        F.col("pickup_zone").alias("zone"),
        "pickup_date",
        pickups.alias("number_of_pickups"),
        F.avg(pickups)
        .over(zone_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
        .alias("average_7_days"),
        (pickups - F.lag(pickups, DAYS_PER_WEEK).over(zone_window)).alias(
            "change_from_last_week"
        ),
    )


def build_hourly_profiles(hourly_counts: DataFrame) -> DataFrame:
    """Return total ``pickups`` and a ``by_hour`` array of 24 hourly counts for each ``zone``.

    ``hourly_counts`` holds ``trips`` by ``pickup_zone``, ``pickup_hour`` and any additional keys.
    """
    return (
        hourly_counts.groupBy(F.col("pickup_zone").alias("zone"), "pickup_hour")
        .agg(F.expr("sum(trips) AS trips"))
        .groupBy("zone")
        .agg(
            F.expr("sum(trips) AS pickups"),
            F.expr(
                "map_from_entries(collect_list(struct(pickup_hour, trips))) AS hours"
            ),
        )
        .selectExpr(
            "zone",
            "pickups",
            "transform(sequence(0, 23), h -> coalesce(hours[h], 0)) AS by_hour",
        )
    )
