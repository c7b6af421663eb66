"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from kerbside.operators import sketches
from kerbside.plans import estimates, preparation
from kerbside.sources.schemas import CORE_COLUMNS
from kerbside.sources.tables import InputFolder
from tests.support import assert_rows_equal, at, listing, select, trip, write_inputs


@pytest.fixture(scope="module")
def large_fleet(tmp_path_factory):
    """Write inputs with more taxis, routes and distances than the sketches can track exactly."""
    rng = random.Random(1)
    trips = [
        trip(
            taxi=rng.randrange(90_000),
            time=at("2015-01-20") + timedelta(days=rng.choice([0, 1, 2, 11])),
            miles=rng.lognormvariate(0, 1),
            start=int(rng.paretovariate(0.35)) % 10**9,
            end=int(rng.paretovariate(0.35)) % 10**9,
        )
        for _ in range(150_000)
    ]
    zones = [listing(index, "AB"[index % 2]) for index in range(200)]
    return write_inputs(tmp_path_factory.mktemp("fleet"), trips=trips, zone_cells=zones)


@pytest.fixture(params=["sample_data", "odd_data", "no_data", "large_fleet"])
def city(request):
    return request.getfixturevalue(request.param)


def test_taxis_per_zone_are_within_five_percent(spark, city):
    exact_sql = "SELECT pickup_zone, count(*), count(DISTINCT taxi_id) FROM reportable GROUP BY 1"
    expected = [
        (zone, pickups, pytest.approx(taxis, rel=0.05, abs=2))
        for zone, pickups, taxis in sorted(select(city, exact_sql))
    ]
    assert sorted(estimates.approx_taxis_per_zone(spark, city).collect()) == expected


def test_daily_and_weekly_active_taxis_are_within_three_percent(spark, city):
    taxis_by_day = defaultdict(list)
    for day, taxi in select(city, "SELECT pickup_date, taxi_id FROM cleaned"):
        taxis_by_day[day.toordinal()].append(taxi)

    def expected_active_taxis(last_day, window_days):
        taxis = {
            taxi for lag in range(window_days) for taxi in taxis_by_day[last_day - lag]
        } - {None}
        return pytest.approx(len(taxis), rel=0.03, abs=2) if taxis else 0

    days = range(min(taxis_by_day), max(taxis_by_day) + 1) if taxis_by_day else []
    expected = [
        (
            day,
            len(taxis_by_day[day]),
            expected_active_taxis(day, 1),
            expected_active_taxis(day, 7),
        )
        for day in days
    ]
    rows = estimates.approx_rolling_active_taxis(spark, city).collect()
    assert sorted((day.toordinal(), *rest) for day, *rest in rows) == expected


def test_weekly_active_taxis_can_be_recomputed_from_stored_sketches(
    spark, large_fleet, tmp_path
):
    result_df = estimates.approx_rolling_active_taxis(spark, large_fleet, str(tmp_path))
    sketches_df = spark.read.parquet(f"{tmp_path}/daily_fleet_sketches")
    header_bytes = 40
    register_bytes = 2**sketches.DAY_SKETCH_BITS
    assert all(
        len(row.taxis) <= header_bytes + register_bytes for row in sketches_df.collect()
    )
    assert_rows_equal(sketches.estimate_active_taxis(sketches_df), result_df.collect())


def test_distance_quantiles_are_within_their_rank_error(spark, city):
    distances = sorted(
        miles for (miles,) in select(city, "SELECT trip_distance FROM cleaned")
    )
    rows = estimates.approx_distance_quantiles(spark, city).collect()

    labels = ["p50", "p90", "p99", "p99.9", "p99.99"]
    assert sorted(row.quantile for row in rows) == (labels if distances else [])
    for label, miles, trip_count in rows:
        probability = float(label[1:]) / 100
        assert trip_count == len(distances)
        assert miles in distances
        assert bisect_left(distances, miles) <= (probability + 0.0001) * trip_count + 1
        assert bisect_right(distances, miles) >= (probability - 0.0001) * trip_count - 1


def test_frequent_routes_include_all_heavy_hitters_and_no_rare_routes(spark, city):
    routes = select(city, "SELECT pickup_h3_index, dropoff_h3_index FROM capped")
    exact_counts = Counter(route for route in routes if None not in route)
    trip_count = exact_counts.total()
    rows = estimates.approx_frequent_cell_pairs(spark, city).collect()

    reported_routes = {row[:2] for row in rows}
    assert len(reported_routes) == len(rows)
    assert reported_routes >= {
        route for route, count in exact_counts.items() if count >= 0.0003 * trip_count
    }
    for start, end, estimate, reported_total in rows:
        assert reported_total == trip_count
        assert exact_counts[start, end] >= 0.0002 * trip_count
        assert abs(estimate - exact_counts[start, end]) <= 0.0001 * trip_count


def test_sample_contains_one_percent_of_each_day(spark, city):
    population = select(city, f"SELECT {', '.join(CORE_COLUMNS)} FROM retained")
    sample = [
        tuple(row) for row in preparation.sample_trip_slice(spark, city).collect()
    ]

    def count_by_day_and_total(rows):
        return Counter(row[1] and row[1].date() for row in rows) + Counter(
            whole=len(rows)
        )

    assert Counter(sample) <= Counter(population)
    sample_sizes = count_by_day_and_total(sample)
    for group, size in count_by_day_and_total(population).items():
        assert abs(sample_sizes[group] - size / 100) <= 5 + math.sqrt(size) / 2


def test_sample_depends_on_seed_but_not_partitioning_or_column_order(spark, odd_data):
    trips_df = InputFolder(spark, odd_data).trips
    sample = sketches.sample_by_hash(trips_df, 0.2).collect()
    reordered_df = trips_df.repartition(7).select(trips_df.columns[::-1])
    assert_rows_equal(
        sketches.sample_by_hash(reordered_df, 0.2).select(trips_df.columns), sample
    )
    assert Counter(sketches.sample_by_hash(trips_df, 0.2, seed=1).collect()) != Counter(
        sample
    )


def test_stored_sample_is_readable_as_trips_table(spark, sample_data, tmp_path):
    sample_df = preparation.sample_trip_slice(spark, sample_data, str(tmp_path))
    stored_df = InputFolder(spark, str(tmp_path)).trips
    assert stored_df.dtypes == InputFolder(spark, sample_data).trips.dtypes
    assert stored_df.count() == sample_df.count() > 0
