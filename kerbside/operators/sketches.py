"""Approximate aggregations using bounded-size sketches, and deterministic sampling.

Each task builds sketches of its own trips, so only the sketches are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import DAYS_PER_WEEK
from kerbside.operators import tallies
from kerbside.operators.insights import calendar_span
from kerbside.session import set_conf_if_unset
from kerbside.sources.schemas import DROPOFF_CELL, PICKUP_CELL

# HyperLogLog sizes as powers of two: standard errors of 0.8% (16 kB) and 0.4% (64 kB).
ZONE_SKETCH_BITS = 14
DAY_SKETCH_BITS = 16

# Maximum KLL sketch size (1.5 MB). Its standard error in rank is about 0.00002.
QUANTILE_SKETCH_SIZE = 65535
DISTANCE_QUANTILES = (0.5, 0.9, 0.99, 0.999, 0.9999)

SKETCHES_PER_MERGE = 1000

# Tasks with more zones or days than this fall back to sort-based aggregation (Spark default: 128).
SKETCHES_PER_TASK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SKETCHES_PER_TASK = 1024

# A frequent-items sketch tracking n items has a count error of at most this factor * row count / n.
_FREQUENT_ITEMS_ERROR = 3.5 * 0.75


def estimate_taxis_per_zone(reportable_trips: DataFrame) -> DataFrame:
    """Return the exact pickup count and approximate distinct taxi count per pickup zone."""
    set_conf_if_unset(
        reportable_trips.sparkSession, SKETCHES_PER_TASK_SETTING, SKETCHES_PER_TASK
    )
    return reportable_trips.groupBy(F.col("pickup_zone").alias("zone")).agg(
        F.expr("count(*) AS number_of_pickups"),
        F.hll_sketch_estimate(F.hll_sketch_agg("taxi_id", ZONE_SKETCH_BITS)).alias(
            "taxis"
        ),
    )


def daily_fleet_sketches(cleaned_trips: DataFrame) -> DataFrame:
    """Return the trip count and a HyperLogLog sketch of taxi IDs per pickup date."""
    set_conf_if_unset(
        cleaned_trips.sparkSession, SKETCHES_PER_TASK_SETTING, SKETCHES_PER_TASK
    )
    return tallies.group_by(cleaned_trips, "pickup_date").agg(
        F.expr("count(*) AS trips"),
        F.hll_sketch_agg("taxi_id", DAY_SKETCH_BITS).alias("taxis"),
    )


def estimate_active_taxis(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct taxis for every date in the sketches' range."""

    def estimate_distinct(sketch: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(F.expr(sketch)))

    exploded_sketches = daily_sketches.select(
        "*", F.expr(f"explode(sequence(0, {DAYS_PER_WEEK - 1})) AS age")
    )
    rolling_counts = exploded_sketches.groupBy(
        F.date_add("pickup_date", "age").alias("pickup_date")
    ).agg(
        F.expr("sum(trips) FILTER (WHERE age = 0) AS number_of_trips"),
        estimate_distinct("CASE WHEN age = 0 THEN taxis END").alias("taxis_day"),
        estimate_distinct("taxis").alias("taxis_7_days"),
    )
    date_spine = calendar_span(daily_sketches).selectExpr(
        "explode(sequence(first_date, last_date)) AS pickup_date"
    )
    return date_spine.join(rolling_counts, "pickup_date", "left").fillna(0)


def estimate_distance_quantiles(
    cleaned_trips: DataFrame, quantiles: Sequence[float] = DISTANCE_QUANTILES
) -> DataFrame:
    """Estimate distance quantiles to within 0.0001 in rank, labelled ``p50``, ``p99.9``, etc."""
    sketch_df = _build_sketch(
        cleaned_trips,
        sketch=F.kll_sketch_agg_double("trip_distance", QUANTILE_SKETCH_SIZE),
        merge=F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE),
    )
    distances = F.kll_sketch_get_quantile_double("sketch", F.lit(list(quantiles)))
    labels = F.lit([f"p{100 * probability:g}" for probability in quantiles])
    return (
        sketch_df.select(F.posexplode(distances), "size")
        .select(labels[F.col("pos")], "col", "size")
        .toDF("quantile", "trip_distance", "number_of_trips")
    )


def find_frequent_routes(
    trips: DataFrame, support: float = 0.0003, error: float = 0.0001
) -> DataFrame:
    """Find cell-to-cell routes whose share of the trips with both cells is at least ``support``.

    The count error is at most ``error / 2`` as a fraction of those trips, and no route with a share
    below ``support - error`` is returned. The long tail of rare routes is never shuffled.
    """
    if not 0 < error <= support / 2:
        raise ValueError(
            f"error must be positive and at most half the support, not {error}"
        )
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    max_routes = math.ceil(1 / (support - error))

    # Cell strings may contain any delimiter, so append the pickup cell's length to split them later.
    routes = trips.selectExpr(
        f"concat({PICKUP_CELL}, {DROPOFF_CELL}, ' ', length({PICKUP_CELL})) AS route"
    ).filter("route IS NOT NULL")
    sketch_df = _build_sketch(
        routes,
        sketch=F.expr(f"approx_top_k_accumulate(route, {max_items_tracked})"),
        merge=F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    return (
        sketch_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_routes}))", "size"
        )
        .filter(F.col("count") >= F.col("size") * (support - error / 2))
        .withColumn("cut", F.expr("int(substring_index(item, ' ', -1))"))
        .withColumn("cells", F.regexp_replace("item", r" \d+\z", ""))
        .selectExpr(
            f"left(cells, cut) AS {PICKUP_CELL}",
            f"substr(cells, cut + 1) AS {DROPOFF_CELL}",
            "count AS estimated_trips",
            "size AS all_trips",
        )
    )


def sample_by_hash(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row with probability ``fraction``, using a hash of its values and the seed.

    Unlike ``DataFrame.sample``, the result doesn't depend on the order or partitioning of the
    input. Duplicate rows are either all included or all excluded.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not at {fraction}")
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), *sorted(df.columns))
    return df.filter(F.shiftrightunsigned(row_hash, 11) < round(fraction * 2**53))


def _build_sketch(df: DataFrame, sketch: Column, merge: Column) -> DataFrame:
    """Return a ``sketch`` of ``df`` and its exact row count (``size``), or no rows if it is empty.

    A large scan produces too many partial sketches for one task to merge, so they are merged in
    two stages.
    """
    partition_groups = df.groupBy(
        F.expr(f"spark_partition_id() DIV {SKETCHES_PER_MERGE}")
    )
    partial_sketches = partition_groups.agg(
        sketch.alias("sketch"), F.expr("count(*) AS size")
    )
    # Group by a constant: a global aggregate also runs on empty input, which the merge can't handle.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        merge.alias("sketch"), F.expr("sum(size) AS size")
    )
    return merged.select("sketch", "size")
