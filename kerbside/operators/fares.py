"""Fare statistics by distance, and outlier detection for fares and distances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators import insights, tallies
from kerbside.operators.cleaning import filter_within_cap
from kerbside.operators.joins import join_lookup
from kerbside.operators.order_statistics import compute_exact_quantiles
from kerbside.rules import DEFAULT_RULES, TripRules
from kerbside.sources.schemas import PICKUP_TIME
from kerbside.workspace import checkpoint

MIN_TRIPS_PER_BIN = 3
MIN_PRICE_PER_MILE = 2.0
PAYMENT_METHODS = {1: "card", 2: "cash", 3: "no charge", 4: "disputed"}

# Prevents floating-point error from clipping a bin whose fares are all identical.
_CLIPPING_TOLERANCE = 0.001


def fare_per_mile(cleaned: DataFrame, min_trips: int = MIN_TRIPS_PER_BIN) -> DataFrame:
    """Compute the average fare per mile for distance bins with at least ``min_trips`` trips."""
    return (
        insights.fare_by_distance_bin(cleaned)
        .filter(F.col("number_of_trips") >= min_trips)
        .withColumn(
            "price_per_mile", F.try_divide("average_total_fare", "trip_distance")
        )
    )


def suggest_distance_cap(
    cleaned: DataFrame,
    min_price: float = MIN_PRICE_PER_MILE,
    min_trips: int = MIN_TRIPS_PER_BIN,
) -> DataFrame:
    """Suggest a cap at the last mile before the price per mile first falls below ``min_price``.

    No tariff is that low, so beyond that point the distances rather than the fares must be wrong.
    Returns one row, which also counts the suspect bins and the trips that the cap would remove.
    """
    binned = cleaned.withColumn("distance_bin", tallies.key(cleaned, "distance_bin"))
    is_below_min_price = (
        F.expr("try_divide(avg(fare_amount), distance_bin)") < min_price
    )
    bins = checkpoint(
        binned.groupBy("distance_bin").agg(
            F.expr("count(*) AS trips"),
            F.expr("count_if(trip_distance > distance_bin) AS rounded_down"),
            (is_below_min_price & (F.count("*") >= min_trips)).alias("is_suspect"),
        )
    )
    cap = bins.filter("is_suspect").selectExpr("min(distance_bin) - 1").scalar()
    over_cap = """CASE WHEN cap IS NULL OR distance_bin < cap THEN 0
                       WHEN distance_bin = cap THEN rounded_down ELSE trips END"""
    return bins.withColumn("cap", cap).selectExpr(
        "max(cap) + 1 AS first_suspect_bin",
        "max(cap) AS distance_cap",
        "count_if(is_suspect) AS suspect_bins",
        f"coalesce(sum({over_cap}), 0) AS trips_over_cap",
    )


def fare_outliers(
    cleaned: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    factor: float = 2.0,
    min_fares: int = MIN_TRIPS_PER_BIN,
) -> DataFrame:
    """Find trips within the cap whose fare is over ``factor`` times above or below the bin median."""
    fares = _bin_fares_by_distance(cleaned, rules)
    medians = compute_exact_quantiles(
        fares, ["distance_bin"], "fare_amount", {"median_fare": 0.5}
    )
    medians = medians.filter(F.col("group_size") >= min_fares)
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    direction = F.when(fare > median * factor, "high").when(
        fare < median / factor, "low"
    )
    return (
        join_lookup(fares, medians, "distance_bin", lookup_rows=_max_bins(rules))
        .select("taxi_id", PICKUP_TIME, "trip_distance", fare, "distance_bin", median)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def fare_quartiles(reportable: DataFrame) -> DataFrame:
    """Compute the fare count and exact fare quartiles per dropoff zone."""
    quartiles = {"lower_quartile": 0.25, "median_fare": 0.5, "upper_quartile": 0.75}
    by_zone = compute_exact_quantiles(
        reportable, ["dropoff_zone"], "fare_amount", quartiles
    )
    return by_zone.toDF("zone", "fares", *quartiles)


def summarize_payments(reportable: DataFrame) -> DataFrame:
    """Compute trip count, trip share, revenue and tip rate per pickup borough and payment method.

    The tip rate is total tips over total fares, for trips with a positive fare and a non-null tip.
    """
    method_map = F.create_map(
        *(F.lit(item) for entry in PAYMENT_METHODS.items() for item in entry)
    )
    method = F.coalesce(method_map[F.col("payment_type")], F.lit("unknown"))
    tip_filter = "FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)"
    totals = reportable.groupBy(
        F.col("pickup_borough").alias("borough"), method.alias("payment_method")
    ).agg(
        F.expr("count(*) AS number_of_trips"),
        F.expr("sum(total_amount) AS takings"),
        F.expr(
            f"try_divide(sum(tip_amount) {tip_filter}, sum(fare_amount) {tip_filter}) AS tip_rate"
        ),
    )
    borough_total = F.sum("number_of_trips").over(Window.partitionBy("borough"))
    return totals.withColumn("share_of_trips", F.col("number_of_trips") / borough_total)


def sigma_clip_fares(
    cleaned: DataFrame,
    rules: TripRules = DEFAULT_RULES,
    sigma: float = 3.0,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute the average fare per distance bin within the cap after iterative sigma clipping.

    Each iteration drops fares more than ``sigma`` standard deviations from the mean of those
    remaining. A bin's remaining fares always form an interval, so the trips are scanned once into
    counts per bin and fare, and each iteration only tightens the bin's lower and upper bounds.
    """
    counts = checkpoint(
        _bin_fares_by_distance(cleaned, rules)
        .groupBy("distance_bin", F.col("fare_amount").alias("fare"))
        .agg(F.expr("count(*) AS copies"))
    )
    # Centre the sum of squares on a typical fare to avoid catastrophic cancellation when the
    # variance is small. A log-scale mean is robust to extreme outliers that are not yet clipped.
    bins = counts.groupBy("distance_bin").agg(
        F.expr("sinh(sum(copies * asinh(fare)) / sum(copies)) AS typical"),
        F.expr("sum(copies) AS fares"),
        F.expr("sum(copies) AS kept_fares"),
        F.expr("0 AS rounds"),
        F.expr("double('-inf') AS low"),
        F.expr("double('inf') AS high"),
    )
    state_columns = bins.columns
    aggregations = [
        F.expr("sum(copies) AS kept"),
        F.expr("sum(copies * fare) / sum(copies) AS mean"),
        F.expr("sum(copies * (fare - typical)) / sum(copies) AS mean_offset"),
        F.expr("sum(copies * pow(fare - typical, 2)) / sum(copies) AS mean_square"),
        F.expr("min(fare) AS cheapest"),
        F.expr("max(fare) AS dearest"),
    ]
    stddev = F.expr("sqrt(greatest(mean_square - pow(mean_offset, 2), 0))")
    mean = F.col("mean")
    max_deviation = stddev * sigma + _CLIPPING_TOLERANCE
    state_updates = {
        "rounds": F.expr("rounds + int(kept < kept_fares)"),
        "kept_fares": F.col("kept"),
        "low": F.greatest("low", F.nanvl(mean - max_deviation, "low")),
        "high": F.least("high", F.nanvl(mean + max_deviation, "high")),
    }
    for _ in range(1 + max_iterations):
        joined = join_lookup(counts, bins, "distance_bin", lookup_rows=_max_bins(rules))
        inliers = joined.filter("fare >= low AND fare <= high OR isnan(fare)")
        bins = checkpoint(
            inliers.groupBy(state_columns).agg(*aggregations).withColumns(state_updates)
        )
        if bins.filter("cheapest < low OR dearest > high").isEmpty():
            break
    result = bins.select("distance_bin", "fares", "kept_fares", "mean", "rounds")
    return result.toDF(
        "trip_distance", "fares", "kept_fares", "average_total_fare", "rounds"
    )


def _bin_fares_by_distance(cleaned: DataFrame, rules: TripRules) -> DataFrame:
    fares = filter_within_cap(cleaned, rules).filter("fare_amount IS NOT NULL")
    return fares.withColumn("distance_bin", tallies.key(fares, "distance_bin"))


def _max_bins(rules: TripRules) -> float:
    return rules.max_distance + 2
