"""Tests that the data quality jobs detect injected faults, all of which are synthetic."""

from datetime import timedelta

import pytest

from kerbside import TripRules
from kerbside.plans import quality
from tests.support import assert_rows_equal, at, cell, listing, trip, write_inputs


def test_detects_outage_across_midnight_without_flagging_period_end(spark, tmp_path):
    start = at("2015-02-11 22:00")
    end = at("2015-02-12 03:00")
    times = (at("2015-02-10") + timedelta(minutes=2 * n) for n in range(6 * 24 * 30))
    data_dir = write_inputs(
        tmp_path, trips=[trip(time=t) for t in times if not start <= t < end]
    )
    actual = quality.outage_periods(
        spark, data_dir, TripRules(period_start=at("2015-02-09 23:59:59"))
    )
    assert_rows_equal(actual.filter("beyond_chance"), [(start, end, 5, 0, 150.0, True)])


@pytest.mark.parametrize(
    "start, end, hours, beyond_chance",
    [
        ("2015-01-15", "2015-01-17", 48, True),
        ("2015-02-12", "2015-02-15", 72, True),
        ("2015-01-20", "2015-02-07", 18 * 24, True),
        ("2015-01-20 03:00", "2015-01-20 04:00", 1, False),
    ],
    ids=["at the start", "at the end", "most of the period", "a lull"],
)
def test_every_gap_is_reported(spark, tmp_path, start, end, hours, beyond_chance):
    start, end = at(start), at(end)
    times = (at("2015-01-15") + timedelta(minutes=20 * n) for n in range(31 * 24 * 3))
    data_dir = write_inputs(
        tmp_path, trips=[trip(time=t) for t in times if not start <= t < end]
    )
    actual = quality.outage_periods(spark, data_dir)
    assert_rows_equal(actual, [(start, end, hours, 0, 3.0 * hours, beyond_chance)])


def test_corrections_deduplicate_trips_and_lookup_and_normalize_cell_ids(
    spark, tmp_path
):
    lookup = [listing(1, "A"), listing(2, "B"), listing(3, "C"), listing(3, "D")]
    trips = [trip(start=1)] * 3 + [trip(start=cell(2).upper()), trip(start=3)]
    data_dir = write_inputs(tmp_path, trips=trips, zone_cells=lookup)
    assert_rows_equal(
        quality.corrected_pickups_by_zone(spark, data_dir),
        [("A", 3, 1, 2), ("B", 0, 1, -1), ("C", 1, 1, 0), ("D", 1, 0, 1)],
    )


def test_pickup_at_previous_dropoff_time_is_not_an_overlap(spark, tmp_path):
    starts = {1: ["12:00", "12:00", "12:10"], 2: ["12:00", "12:09", "13:00", "14:00"]}
    trips = [
        trip(taxi, f"2015-01-20 {time}") for taxi in starts for time in starts[taxi]
    ]
    actual = quality.overlapping_trips_by_taxi(
        spark, write_inputs(tmp_path, trips=trips)
    )
    assert_rows_equal(actual, [(2, 4, 1, 0.25)])
