"""Detect taxi meters whose anomaly rates exceed the fleet's.

Baselines use quartiles, which are robust to outliers, computed per peer group: distance by zone
pair, time per mile by trip length, and fare per mile by trip length and duration, since time spent
in traffic is also charged. Baselines of groups with few trips or few taxis are shrunk towards a
parent group and ultimately the whole fleet, so that uncommon trips can still be evaluated.

Each trip is then checked against ``ANOMALY_INDICATORS``. Every meter triggers some occasionally,
so a taxi is scored by how unlikely its count of flagged trips would be at the fleet-wide rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators import geocoding
from kerbside.operators.joins import join_lookup
from kerbside.operators.order_statistics import (
    compute_exact_quantiles,
    rank_distinct_values,
)
from kerbside.sources.schemas import DROPOFF_TIME, PICKUP_TIME
from kerbside.workspace import checkpoint

# A condition is null if a trip can't be evaluated. Faulty meters produce outliers. Tampered
# meters look plausible on each trip, but exceed the upper quartile far too often.
ANOMALY_INDICATORS = {
    "wild_fares": "fare_amount <= 0 OR fare NOT BETWEEN fare_norm.low AND fare_norm.high",
    "high_fares": "fare > fare_norm.upper_quartile",
    "wild_distances": (
        "trip_distance <= 0 OR distance NOT BETWEEN distance_norm.low AND distance_norm.high"
    ),
    "long_distances": "distance > distance_norm.upper_quartile",
    "wrong_clock": (
        "seconds <= 0 OR pace NOT BETWEEN pace_norm.low AND pace_norm.high"
        " OR days_to_arrive NOT BETWEEN 0 AND 30"
    ),
    "lost_position": "pickup_zone IS NULL OR dropoff_zone IS NULL",
}

# (metric, peer group key) pairs, ordered from coarsest to finest for each metric.
_PEER_GROUPS = (
    ("fare", "fleet"),
    ("fare", "length_class"),
    ("fare", "ride_class"),
    ("pace", "fleet"),
    ("pace", "length_class"),
    ("distance", "fleet"),
    ("distance", "zone_pair"),
)

# A group's baseline gets full weight at these trip and taxi counts, and proportionally less below.
TRUSTED_TRIPS = 20
TRUSTED_TAXIS = 5

ANOMALY_SCORE_THRESHOLD = 5.0

# Accurate meters still differ slightly, for example in rounding. This intraclass correlation
# between a taxi's trips prevents large samples from making such differences significant.
_SAME_METER_CORRELATION = 0.002

# Metrics are log-scaled into 2% bins. An outlier lies outside the quartiles by more than three
# times the interquartile range (IQR), with a minimum margin of 20 bins (a factor of 1.5).
_BINS_PER_LOG_UNIT = 50
_WILD_SPREADS, _WILD_STEPS = 3, 20

_SECONDS_PER_DAY = 24 * 60 * 60


def score_meters(trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    """Rank taxis by descending anomaly score and report their rate for each indicator.

    ``trips`` should be raw, since cleaning removes the anomalies. ``anomaly_score`` is the score
    of ``main_symptom`` and is comparable to a z-score; at most two taxis in a million exceed
    ``ANOMALY_SCORE_THRESHOLD`` by chance. Tied scores share a rank.
    """
    taxi_counts = checkpoint(
        _count_anomaly_indicators(
            _with_baselines(_compute_trip_metrics(trips, zone_cells))
        )
    )
    fleet_rates = taxi_counts.selectExpr(
        *(
            f"try_divide(sum({name}.hits), sum({name}.judged)) AS {name}"
            for name in ANOMALY_INDICATORS
        )
    ).first()

    indicator_scores = (
        F.struct(
            _deviance_score(name, fleet_rates[name]).alias("score"),
            F.lit(name).alias("symptom"),
        )
        for name in ANOMALY_INDICATORS
    )
    scored = taxi_counts.withColumn("worst", F.greatest(*indicator_scores)).selectExpr(
        "*", "round(worst.score, 3) AS anomaly_score"
    )
    ranks = checkpoint(
        rank_distinct_values(scored, [], "anomaly_score").selectExpr(
            "value AS anomaly_score", "group_size - below - copies + 1 AS rank"
        )
    )
    ranked = join_lookup(scored, ranks, "anomaly_score", lookup_rows=ranks.count())
    return ranked.selectExpr(
        "taxi_id",
        "rank",
        "anomaly_score",
        f"anomaly_score >= {ANOMALY_SCORE_THRESHOLD} AS is_suspect",
        "CASE WHEN anomaly_score > 0 THEN worst.symptom END AS main_symptom",
        "number_of_trips",
        *(
            f"try_divide({name}.hits, {name}.judged) AS {name}_rate"
            for name in ANOMALY_INDICATORS
        ),
    ).orderBy("rank", "taxi_id")


def _compute_trip_metrics(trips: DataFrame, zone_cells: DataFrame) -> DataFrame:
    def log_bin(column: str, bins_per_unit: int = _BINS_PER_LOG_UNIT) -> str:
        return f"try_cast(rint(ln({column}) * {bins_per_unit}) AS bigint)"

    def seconds_since_pickup(timestamp_col: str) -> Column:
        return F.unix_timestamp(timestamp_col) - F.unix_timestamp(PICKUP_TIME)

    zones = geocoding.resolve_zone_per_cell(zone_cells)
    return (
        geocoding.join_both_ends(trips.filter("taxi_id IS NOT NULL"), zones, "left")
        .withColumn("seconds", seconds_since_pickup(DROPOFF_TIME))
        .withColumn(
            "days_to_arrive", seconds_since_pickup("received_at") / _SECONDS_PER_DAY
        )
        .selectExpr(
            "*",
            "0L AS fleet",
            f"{log_bin('try_divide(fare_amount, trip_distance)')} AS fare",
            f"{log_bin('try_divide(seconds, trip_distance)')} AS pace",
            f"{log_bin('trip_distance')} AS distance",
            f"{log_bin('trip_distance', 10)} AS length_class",
            f"{log_bin('trip_distance', 10)} * 1000 + {log_bin('seconds', 10)} AS ride_class",
            "CASE WHEN pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL"
            " THEN xxhash64(pickup_zone, dropoff_zone) END AS zone_pair",
        )
    )


def _with_baselines(trip_metrics: DataFrame) -> DataFrame:
    """Add a ``<metric>_norm`` baseline column for each metric, blended across its peer groups."""
    baselines = checkpoint(_compute_peer_baselines(trip_metrics))
    row_counts = dict(baselines.groupBy("peer_group").count().collect())
    for i, (metric, peer_key) in enumerate(_PEER_GROUPS):
        group_baselines = baselines.filter(f"peer_group = {i}").selectExpr(
            f"peers AS {peer_key}", "struct(lower, upper, trust) AS own"
        )
        parent_col = (
            f"{metric}_norm" if f"{metric}_norm" in trip_metrics.columns else "own"
        )
        trip_metrics = join_lookup(
            trip_metrics,
            group_baselines,
            peer_key,
            "left",
            lookup_rows=row_counts.get(i, 0),
        )
        trip_metrics = trip_metrics.withColumn(
            f"{metric}_norm", _blend_baseline(F.col(parent_col))
        ).drop("own")
    return trip_metrics


def _compute_peer_baselines(trip_metrics: DataFrame) -> DataFrame:
    """Compute the quartiles and blending weight (``trust``) of each peer group."""
    stack_args = ", ".join(
        f"{i}, {peer_key}, {metric}"
        for i, (metric, peer_key) in enumerate(_PEER_GROUPS)
    )
    readings = trip_metrics.selectExpr(
        "taxi_id",
        f"stack({len(_PEER_GROUPS)}, {stack_args}) AS (peer_group, peers, reading)",
    ).dropna()
    keys = ["peer_group", "peers"]
    quartiles = compute_exact_quantiles(
        readings, keys, "reading", {"lower": 0.25, "upper": 0.75}
    )
    taxis_per_group = readings.groupBy(keys).agg(
        F.approx_count_distinct("taxi_id", 0.15).alias("taxis")
    )
    weight = F.least(
        F.col("group_size") / TRUSTED_TRIPS,
        (F.col("taxis") - 1) / (TRUSTED_TAXIS - 1),
        F.lit(1.0),
    )
    return quartiles.join(taxis_per_group, keys).withColumn("trust", weight)


def _blend_baseline(parent: Column) -> Column:
    """Interpolate from the parent baseline to the group's ``own`` quartiles by weight ``trust``.

    A value counts as high only if it exceeds both the blended and the group's upper quartile,
    because the parent baseline is too coarse to determine this alone.
    """
    group = F.col("own")
    lower, upper = (
        parent[quartile]
        + F.zeroifnull(group["trust"] * (group[quartile] - parent[quartile]))
        for quartile in ("lower", "upper")
    )
    margin = F.greatest(_WILD_SPREADS * (upper - lower), F.lit(_WILD_STEPS))
    return F.struct(
        lower.alias("lower"),
        upper.alias("upper"),
        (lower - margin).alias("low"),
        (upper + margin).alias("high"),
        F.greatest(upper, group["upper"]).alias("upper_quartile"),
    )


def _count_anomaly_indicators(trips: DataFrame) -> DataFrame:
    flags = trips.selectExpr(
        "taxi_id",
        *(f"{condition} AS {name}" for name, condition in ANOMALY_INDICATORS.items()),
    )
    return flags.groupBy("taxi_id").agg(
        F.expr("count(*) AS number_of_trips"),
        *(
            F.expr(
                f"struct(count_if({name}) AS hits, count({name}) AS judged) AS {name}"
            )
            for name in ANOMALY_INDICATORS
        ),
    )


def _deviance_score(indicator: str, fleet_rate: float | None) -> Column:
    """Return the square root of a taxi's scaled binomial deviance; 0 at or below the fleet rate."""
    if not fleet_rate or fleet_rate == 1:
        return F.lit(0.0)
    hits = f"{indicator}.hits"
    trials = f"{indicator}.judged"
    rate = f"{fleet_rate!r}D"

    def deviance_term(observed: str, expected_rate: str) -> str:
        return f"coalesce({observed} * ln(try_divide({observed}, {trials} * {expected_rate})), 0)"

    deviance = f"2 * ({deviance_term(hits, rate)} + {deviance_term(f'({trials} - {hits})', f'(1 - {rate})')})"
    scaled_deviance = f"{deviance} / (1 + {trials} * {_SAME_METER_CORRELATION})"
    return F.expr(
        f"if({hits} > {trials} * {rate}, sqrt(greatest({scaled_deviance}, 0)), 0D)"
    )
