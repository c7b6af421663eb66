"""Tests for sigma clipping, quantiles, outlier detection and distance cap selection."""

import math
import random
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest

from kerbside.operators.order_statistics import compute_exact_quantiles
from kerbside.plans import fares
from tests.support import assert_rows_equal, select, trip, write_inputs


@pytest.fixture(scope="module")
def long_tails(tmp_path_factory):
    """Write inputs with one bin that needs over ten clipping passes, plus low-variance bins."""
    fares_by_miles = {
        1.0: [10.0] * 40 + [10.0 * 5**power for power in range(1, 14)],
        2.0: [7.1] * 30,
        3.0: [8.0] * 30 + [8.0005],
        4.0: [1e9] * 30 + [1e9 + 1],
        5.0: [None],
    }
    trips = [
        trip(miles=miles, fare=fare)
        for miles in fares_by_miles
        for fare in fares_by_miles[miles]
    ]
    return write_inputs(tmp_path_factory.mktemp("tails"), trips=trips)


@pytest.mark.parametrize("data", ["sample_data", "odd_data", "no_data", "long_tails"])
def test_clipping_matches_reference_implementation(spark, request, data):
    data = request.getfixturevalue(data)
    fares_by_bin, expected = defaultdict(list), []
    for miles, fare in select(data, "SELECT distance_bin, fare_amount FROM capped"):
        if fare is not None:
            fares_by_bin[miles].append(fare)
    for miles, bin_fares in fares_by_bin.items():
        remaining, passes = bin_fares, 0
        for _ in range(10):
            mean, max_deviation = fmean(remaining), 3 * pstdev(remaining) + 0.001
            inliers = [fare for fare in remaining if abs(fare - mean) <= max_deviation]
            remaining, passes = inliers, passes + (len(inliers) < len(remaining))
        expected.append(
            (miles, len(bin_fares), len(remaining), fmean(remaining), passes)
        )

    assert_rows_equal(fares.clipped_fare_by_distance_bin(spark, data), expected)


def test_clipping_skips_bins_with_undefined_stddev(spark, tmp_path):
    fares_by_miles = {
        1.0: [math.nan, 5.0],
        2.0: [math.inf, 5.0],
        3.0: [8.0] * 30 + [900.0],
    }
    trips = [
        trip(miles=miles, fare=fare)
        for miles in fares_by_miles
        for fare in fares_by_miles[miles]
    ]
    result_df = fares.clipped_fare_by_distance_bin(
        spark, write_inputs(tmp_path, trips=trips)
    )
    assert_rows_equal(
        result_df, [(1, 2, 2, math.nan, 0), (2, 2, 2, math.inf, 0), (3, 31, 30, 8.0, 1)]
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.uniform(-1, 1) * 10 ** rng.uniform(-9, 300) for _ in range(500)],
        "narrow": [10 + rng.random() / 1000 for _ in range(501)],
        "ties": [float(rng.randrange(3)) for _ in range(100)],
        "single": [4.5],
        None: [-0.0, 0.0, 1.0, 2.0],
    }
    probabilities = {
        "low": 0.0,
        "quarter": 0.25,
        "half": 0.5,
        "tail": 0.99,
        "high": 1.0,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("no values", None)], "name string, fare double")

    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(
        compute_exact_quantiles(df, ["name"], "fare", probabilities), expected
    )


def test_exact_quantiles_sort_infinity_and_nan_as_extremes(spark):
    values = [math.nan, math.inf, 1.0, 2.0, 3.0, -math.inf, -math.inf]
    df = spark.createDataFrame([(value,) for value in values], "fare double")
    assert_rows_equal(
        compute_exact_quantiles(df, [], "fare", {"median": 0.5}), [(7, 2.0)]
    )


def test_fare_exactly_at_threshold_is_not_an_outlier(spark, tmp_path):
    trips = [trip(fare=fare) for fare in (4.99, 5.0, 9.0, 11.0, 20.0, 20.01, None)]
    sparse_bin_trips = [trip(miles=9.0, fare=fare) for fare in (1.0, 1000.0, None)]
    result_df = fares.fare_outlier_trips(
        spark, write_inputs(tmp_path, trips=trips + sparse_bin_trips)
    )
    assert_rows_equal(
        result_df.select("fare_amount", "median_fare", "direction"),
        [(4.99, 10.0, "low"), (20.01, 10.0, "high")],
    )


def test_trips_over_the_suggested_cap_are_counted_by_raw_distance(spark, tmp_path):
    plausible_trips = [
        trip(miles=miles, fare=100.0) for miles in (8.6, 9.0, 9.4, 30.0, 3e9)
    ]
    low_fare_trips = [
        trip(miles=miles, fare=5.0) for miles in [10.0, 20.0] * 3 + [5.0] * 2
    ]
    result_df = fares.choose_distance_cap(
        spark, write_inputs(tmp_path, trips=plausible_trips + low_fare_trips)
    )
    assert_rows_equal(result_df, [(10, 9, 2, 9)])
