"""Tests for the standard reports, using small inputs with hand-computed results."""

import pytest

from kerbside.operators import insights
from kerbside.plans import preparation, reports
from kerbside.rules import TripRules
from tests.support import (
    assert_rows_equal,
    at,
    cell,
    read_csv_lines,
    listing,
    trip,
    write_inputs,
)


def test_period_bounds_are_inclusive(spark, tmp_path):
    inside = ["2015-01-15 00:00", "2015-02-15 00:00"]
    outside = ["2015-01-14 23:59:59.999999", "2015-02-15 00:00:00.000001", None]
    data_dir = write_inputs(
        tmp_path, trips=[trip(time=time) for time in inside + outside]
    )
    actual = preparation.clean_trips(spark, data_dir).select("tpep_pickup_datetime")
    assert_rows_equal(actual, [(at(time),) for time in inside])


def test_erasure_keeps_trips_with_null_taxi_id(spark, tmp_path):
    trips = [trip(taxi) for taxi in (1, 2, 2, 2**32 + 1, None)]
    data_dir = write_inputs(tmp_path, trips=trips, erased_taxis=[1, 1, None])
    actual = preparation.clean_trips(spark, data_dir).select("taxi_id")
    assert_rows_equal(actual, [(2,), (2,), (2**32 + 1,), (None,)])


def test_distance_report_rounds_half_up_and_precedes_distance_cap_and_geocoding(
    spark, tmp_path
):
    fares = {
        0.0: 9.0,
        0.49999999999999994: 3.0,
        0.5: 4.0,
        1.4: None,
        2.5: -8.0,
        100.0: 1.0,
    }
    trips = [trip(miles=miles, fare=fare, end="0") for miles, fare in fares.items()]
    data_dir = write_inputs(tmp_path / "in", trips=[*trips, trip(miles=3e9, fare=None)])
    reports.fare_by_distance_bin(spark, data_dir, str(tmp_path))
    assert read_csv_lines(tmp_path / "insight_1") == [
        "trip_distance,average_total_fare,number_of_trips",
        ",,1",
        "0,3.0,1",
        "1,4.0,2",
        "3,-8.0,1",
        "100,1.0,1",
    ]


def test_zone_reports_require_exact_non_null_lookup_match_for_pickup_and_dropoff(
    spark, tmp_path
):
    lookup = [listing(1, "A"), listing(2, "B"), listing(2, "B"), listing(3, "C", None)]
    invalid_trips = [
        trip(end=3),
        trip(end=None),
        trip(end=cell(1).upper()),
        trip(miles=65.2),
    ]
    valid_trips = [trip(end=1, miles=65.0), trip(start=2, end=2)]
    data_dir = write_inputs(
        tmp_path, trips=invalid_trips + valid_trips, zone_cells=lookup
    )
    assert_rows_equal(reports.pickups_by_zone(spark, data_dir), [("A", 1), ("B", 4)])


def test_borough_averages_are_over_trips_rather_than_zones(spark, tmp_path):
    trips = [
        trip(end=3, fare=6.0, miles=1.0),
        trip(end=3, fare=12.0, miles=2.0),
        trip(end=3, fare=None, miles=3.0),
        trip(end=4, fare=30.0, miles=12.0),
        trip(end=1, fare=None, miles=7.0),
    ]
    actual = reports.dropoff_stats_by_borough(
        spark, write_inputs(tmp_path, trips=trips)
    )
    assert_rows_equal(actual, [("North", 4, 16.0, 4.5), ("Centre", 1, None, 7.0)])


def test_top_dropoffs_break_ties_by_name_and_are_limited_to_five(spark, tmp_path):
    names = ["Quay", "mill", "Mill", "Abbey", "Zoo", "Öde", "Park"]
    trips = [trip(start=0, end=end) for end in (0, 1, 2, 3, 4, 4, 5, 6)] + [
        trip(start=6, end=1)
    ]
    lookup = [listing(index, name) for index, name in enumerate(names)]
    data_dir = write_inputs(tmp_path, trips=trips, zone_cells=lookup)
    assert_rows_equal(
        reports.top_dropoffs_per_pickup_zone(spark, data_dir),
        [
            ("Quay", "Zoo", 2, 1),
            ("Quay", "Abbey", 1, 2),
            ("Quay", "Mill", 1, 3),
            ("Quay", "Park", 1, 4),
            ("Quay", "Quay", 1, 5),
            ("Park", "mill", 1, 1),
        ],
    )


def test_hourly_averages_count_days_without_trips(spark, tmp_path):
    times = [
        "2015-01-20 23:59",
        "2015-01-21 07:00",
        "2015-01-21 07:59",
        "2015-01-24 00:00",
    ]
    data_dir = write_inputs(tmp_path, trips=[trip(time=time) for time in times])
    actual = reports.average_trips_per_hour(spark, data_dir)
    assert_rows_equal(actual, [("00", 0.2), ("07", 0.4), ("23", 0.2)])


def test_hour_in_session_time_zone_dst_gap_is_reported_as_recorded(spark, tmp_path):
    data_dir = write_inputs(tmp_path, trips=[trip(time="2015-03-08 02:30")])
    rules = TripRules(at("2015-03-08 02:30"), at("2015-03-31"))
    assert_rows_equal(
        reports.average_trips_per_hour(spark, data_dir, rules=rules), [("02", 1.0)]
    )


def test_reports_accept_dataframes_with_string_timestamps_and_integer_columns(spark):
    rows = [
        ("Isle", 7, 2, "2015-01-20 7:05:31.0"),
        ("Isle", 8, 5, "2015-01-21 17:00:00.0"),
    ]
    columns = [
        "dropoff_borough",
        "fare_amount",
        "trip_distance",
        "tpep_pickup_datetime",
    ]
    trips = spark.createDataFrame(rows, columns)
    assert_rows_equal(
        insights.dropoff_stats_by(trips, "borough"), [("Isle", 2, 7.5, 3.5)]
    )
    assert_rows_equal(
        insights.average_trips_per_hour(trips), [("07", 0.5), ("17", 0.5)]
    )


def test_empty_report_overwrites_previous_output(spark, odd_data, no_data, tmp_path):
    for data_dir in (odd_data, no_data):
        reports.pickups_by_borough(spark, data_dir, str(tmp_path))
    assert read_csv_lines(tmp_path / "insight_3") == ["zone,number_of_pickups"]


@pytest.mark.parametrize(
    "rules",
    [
        {"period_end": at("2015-01-01")},
        {"period_start": at("2015-01-15T00:00+01:00")},
        {"max_distance": 0},
        {"max_distance": float("nan")},
    ],
)
def test_invalid_rules_are_rejected(rules):
    with pytest.raises(ValueError):
        TripRules(**rules)
