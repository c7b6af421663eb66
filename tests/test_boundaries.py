"""Boundary tests for each job's rules, with hand-computed expected results."""

from datetime import date, timedelta

from kerbside.plans import fares, predictions, preparation, quality, streams, traffic
from tests.support import assert_rows_equal, at, cell, listing, trip, write_inputs

ONE_MICROSECOND = timedelta(microseconds=1)
DUPLICATE_LISTINGS = [
    listing(1, "A"),
    listing(1, "A2"),
    listing(2, "B"),
    listing(2, "B"),
    listing(2, "B3", None),
]


def test_shift_spans_midnight_and_gap_of_exactly_three_hours(spark, tmp_path):
    evening = at("2015-01-20 22:30")
    night = at("2015-01-21 01:30")
    morning = night + timedelta(hours=3) + ONE_MICROSECOND
    trips = [
        trip(1, evening),
        trip(1, night),
        trip(1, night),
        trip(1, morning, fare=None),
    ]
    assert_rows_equal(
        traffic.taxi_shifts(spark, write_inputs(tmp_path, trips=[*trips, trip(None)])),
        [(1, evening, night, 3, 6.0, 30.0), (1, morning, morning, 1, 2.0, None)],
    )


def test_empty_move_requires_gap_of_zero_to_one_hour_inclusive(spark, tmp_path):
    dropoff_time = at("2015-01-20 12:10")
    hour = timedelta(hours=1)
    gaps = [-ONE_MICROSECOND, timedelta(0), hour, hour + ONE_MICROSECOND]
    trips = [trip(taxi, end=2) for taxi in range(4)]
    trips += [trip(taxi, dropoff_time + gap, start=3) for taxi, gap in enumerate(gaps)]
    result_df = traffic.empty_moves_between_zones(
        spark, write_inputs(tmp_path, trips=trips * 2)
    )
    assert_rows_equal(result_df, [("B", "C", 2, 30.0)])


def test_geocoding_returns_one_row_per_pair_of_lookup_matches(spark, tmp_path):
    trips = [trip(1), trip(2, end=9), trip(3, start=None, end=cell(2).upper())]
    data_dir = write_inputs(tmp_path, trips=trips, zone_cells=DUPLICATE_LISTINGS)
    result_df = preparation.geocode_trip_ends(spark, data_dir)
    assert_rows_equal(
        result_df.select("taxi_id", "pickup_zone", "dropoff_zone"),
        [
            *((1, start, end) for start in ("A", "A2") for end in ("B", "B", "B3")),
            (2, "A", None),
            (2, "A2", None),
            (3, None, None),
        ],
    )


def test_funnel_row_count_increases_with_duplicate_lookup_keys(spark, tmp_path):
    trips = [
        trip(time=None),
        trip(miles=0.0),
        trip(7),
        trip(miles=65.1),
        trip(),
        trip(end=9),
    ]
    data_dir = write_inputs(
        tmp_path, trips=trips, erased_taxis=[7, 7], zone_cells=DUPLICATE_LISTINGS
    )
    assert_rows_equal(
        quality.cleaning_funnel(spark, data_dir),
        [
            (1, "read", 6, 0),
            (2, "in_range", 5, 1),
            (3, "positive_distance", 4, 1),
            (4, "not_erased", 3, 1),
            (5, "within_cap", 2, 1),
            (6, "zones_attached", 8, -6),
            (7, "geocoded", 4, 4),
        ],
    )


def test_unmatched_cell_reports_first_applicable_cause(spark, tmp_path):
    lookup = [
        listing(1, "A"),
        listing(1, None),
        listing(2, "B", None),
        listing(2, "B", None),
    ]
    dropoff_cells = [
        None,
        cell(2),
        cell(2).upper(),
        f" {cell(1)}",
        cell(9),
        "",
        cell(1),
    ]
    trips = [*(trip(end=end) for end in dropoff_cells), trip(start=2, end=2)]
    assert_rows_equal(
        quality.unmatched_cells(
            spark, write_inputs(tmp_path, trips=trips, zone_cells=lookup)
        ),
        [
            (None, "missing", 0, 1),
            (cell(2), "incomplete", 1, 2),
            (cell(2).upper(), "misspelt", 0, 1),
            (f" {cell(1)}", "misspelt", 0, 1),
            (cell(9), "unlisted", 0, 1),
            ("", "unlisted", 0, 1),
        ],
    )


def test_rejected_trip_reports_first_failed_rule(spark, tmp_path):
    unlisted_cells = {"start": 9, "end": 9}
    trips = [
        trip(1, at("2015-02-15") + ONE_MICROSECOND, miles=0.0, **unlisted_cells),
        trip(2, miles=None, **unlisted_cells),
        trip(3, miles=65.01, **unlisted_cells),
        trip(4, miles=65.0, **unlisted_cells),
        trip(5, "2015-02-15 00:00", end=None),
        trip(6, "2015-01-15 00:00", miles=65.0),
        trip(7, time=None),
    ]
    data_dir = write_inputs(
        tmp_path, trips=trips, erased_taxis=[7], zone_cells=DUPLICATE_LISTINGS
    )
    reasons = ["time_range", "no_distance", "over_cap", "pickup_cell", "dropoff_cell"]
    result_df = quality.quarantine_rejected_trips(spark, data_dir).select(
        "taxi_id", "reason"
    )
    assert_rows_equal(result_df, enumerate(reasons, start=1))


def test_fare_per_mile_is_null_for_zero_and_null_bins(spark, tmp_path):
    trips = [trip(miles=0.49), trip(miles=3e9), trip(miles=4.0, fare=None)] * 3
    trips += [trip(miles=1.5, fare=6.0), trip(miles=2.49, fare=12.0), trip(fare=None)]
    trips += [trip(miles=0.5)] * 2
    assert_rows_equal(
        fares.fare_per_mile_by_bin(spark, write_inputs(tmp_path, trips=trips)),
        [
            (0, 10.0, 3, None),
            (None, 10.0, 3, None),
            (4, None, 3, None),
            (2, 9.0, 3, 4.5),
        ],
    )


def test_fare_model_needs_distinct_distances_and_r_squared_needs_distinct_fares(
    spark, tmp_path
):
    samples_by_borough = {
        "One distance": [(2.1, 5.0), (2.1, 9.0), (2.1, 9.0)],
        "Flat": [(1.0, 7.1), (3.0, 7.1), (4.0, 7.1)],
        "Metered": [(1.0, 4.0), (2.0, 8.0), (3.0, 6.0), (9.0, 0.0)],
    }
    lookup = [
        listing(index, "Z", borough) for index, borough in enumerate(samples_by_borough)
    ]
    trips = [
        trip(miles=miles, fare=fare, start=index, end=0)
        for index, borough in enumerate(samples_by_borough)
        for miles, fare in samples_by_borough[borough]
    ]
    data_dir = write_inputs(tmp_path, trips=trips, zone_cells=lookup)
    assert_rows_equal(
        predictions.fare_model_by_borough(spark, data_dir),
        [
            ("One distance", 3, None, None, None),
            ("Flat", 3, 7.1, 0.0, None),
            ("Metered", 3, 4.0, 1.0, 0.25),
        ],
    )


def test_pickup_is_late_only_if_received_over_three_hours_after_window_start(
    spark, tmp_path
):
    deadline = at("2015-01-20 15:00")
    arrival_times = [deadline, deadline + ONE_MICROSECOND, None, at("2024-01-01")]
    trips = [trip(time="2015-01-20 12:59", received_at=time) for time in arrival_times]
    result_df = streams.stream_hourly_zone_pickups(
        spark, write_inputs(tmp_path, trips=trips)
    )
    assert_rows_equal(result_df, [("A", at("2015-01-20 12:00"), 4, 2)])


def test_daily_trend_includes_days_without_trips(spark, tmp_path):
    trips = [trip(time="2015-01-20 08:00")] * 7 + [
        trip(time="2015-01-27 08:00", start=2)
    ]
    result_df = traffic.zone_daily_trend(spark, write_inputs(tmp_path, trips=trips))
    assert_rows_equal(
        result_df,
        [
            ("A", date(2015, 1, 20), 7, 7.0, None),
            *(("A", date(2015, 1, 20 + n), 0, 7 / (n + 1), None) for n in range(1, 7)),
            ("A", date(2015, 1, 27), 0, 0.0, -7),
            *(("B", date(2015, 1, 20 + n), 0, 0.0, None) for n in range(7)),
            ("B", date(2015, 1, 27), 1, 1 / 7, 1),
        ],
    )


def test_weekday_average_includes_days_without_trips(spark, tmp_path):
    trips = [trip(time="2015-01-19 23:59")] * 3 + [
        trip(time="2015-02-01 00:00", start=3)
    ]
    assert_rows_equal(
        traffic.weekday_hour_profile(spark, write_inputs(tmp_path, trips=trips)),
        [("Centre", 1, "23", 2, 1.5), ("North", 7, "00", 2, 0.5)],
    )


def test_hourly_counts_are_zero_filled_for_days_without_trips(spark, tmp_path):
    trips = [trip(time="2015-01-20 23:59")] * 2 + [trip(time="2015-01-22 00:00")]
    counts = {(20, 23): 2, (22, 0): 1}
    assert_rows_equal(
        traffic.trips_per_date_hour(spark, write_inputs(tmp_path, trips=trips)),
        [
            (date(2015, 1, day), f"{hour:02}", counts.get((day, hour), 0), 3)
            for day in (20, 21, 22)
            for hour in range(24)
        ],
    )


def test_travel_times_are_neither_rounded_nor_capped(spark, tmp_path):
    trips = [trip(minutes=minutes) for minutes in (2.1, 2.1, 0, -5, None)]
    trips += [trip(end=3, minutes=minutes) for minutes in (170, 190, 200)]
    assert_rows_equal(
        traffic.zone_pair_travel_times(spark, write_inputs(tmp_path, trips=trips)),
        [("A", "B", 2, 2.1, 2.1), ("A", "C", 3, 190.0, 198.0)],
    )


def test_occupancy_interval_includes_pickup_and_excludes_dropoff(spark, tmp_path):
    trips = [trip(time="2015-01-20 11:30", minutes=90)] * 2 + [
        trip(time="2015-01-20 13:00")
    ]
    trips += [trip(time=at("2015-01-20 13:10") - ONE_MICROSECOND, minutes=0)]
    trips += [
        trip(time="2015-01-20 13:10", minutes=20),
        trip(time="2015-02-14 21:45", minutes=1e6),
    ]
    trips += [trip(time="2015-02-15 00:00", start=3)]
    result_df = traffic.fleet_occupancy(spark, write_inputs(tmp_path, trips=trips))
    assert_rows_equal(
        result_df.groupBy("borough").count(), [("Centre", 744), ("North", 744)]
    )
    assert_rows_equal(
        result_df.filter("peak_trips != 0 OR occupied_hours != 0").drop("borough"),
        [
            (at("2015-01-20 11:00"), 2, 1.0),
            (at("2015-01-20 12:00"), 2, 2.0),
            (at("2015-01-20 13:00"), 1, 0.5),
            (at("2015-02-14 21:00"), 1, 0.25),
            (at("2015-02-14 22:00"), 1, 1.0),
            (at("2015-02-14 23:00"), 1, 1.0),
        ],
    )
