"""Tests for report restatement and the anonymized release, using hand-computed results."""

import json

import pytest

from kerbside.operators import geocoding, privacy
from kerbside.plans import publication
from kerbside.plans.inputs import TripInputs
from kerbside.sources.schemas import PICKUP_TIME
from kerbside.workspace import checkpoint
from tests.support import (
    assert_rows_equal,
    at,
    cell_number,
    read_csv_lines,
    make_file_lines,
    listing,
    trip,
    write_inputs,
)


def test_restatement_applies_all_correction_types(spark, tmp_path):
    exported = [
        trip(taxi, start=3) | {PICKUP_TIME: "2015-01-20 7:05:31.0"} for taxi in (1, 7)
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        trips=[
            trip(start=4),
            trip(time="2015-01-21 08:00"),
            trip(7, "2015-01-21 08:00"),
        ],
        resent_trips=[trip(start=2), trip(start=2), trip(7, start=2)],
        text_time_trips=exported,
        erasure_file_lines=make_file_lines("a.csv", "id", "7"),
        zone_file_lines=make_file_lines(
            "z.csv", "header", f"{cell_number(2)},Renamed,Centre"
        ),
    )
    for _ in range(2):
        actual = publication.restate_published_reports(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            actual.filter("report = 2").select(
                "label", "status", "trips_before", "trips_after"
            ),
            [
                ("A", "both", 2, 1),
                ("C", "added", None, 1),
                ("D", "removed", 1, None),
                ("Renamed", "added", None, 2),
            ],
        )
        assert read_csv_lines(tmp_path / "insight_2")[1:] == ["A,1", "C,1", "Renamed,2"]


def test_groups_are_generalized_until_they_have_five_distinct_taxis(spark, tmp_path):
    trips = [trip(taxi, "2015-01-20 08:30") for taxi in (1, 2, 3, 4, 5, None)]
    trips += [trip(taxi, f"2015-01-20 1{taxi}:00", fare=None) for taxi in range(5)]
    trips += [trip(taxi, end=3 + taxi % 2, fare=float(taxi)) for taxi in range(5)]
    trips += [trip(taxi, start=2) for taxi in (1, 2, 3, 4, None)] * 10
    actual = publication.anonymous_flow_release(
        spark, write_inputs(tmp_path / "in", trips=trips), str(tmp_path)
    )
    assert_rows_equal(
        actual,
        [
            (1, "A", "B", at("2015-01-20 08:00"), 6, 10.0),
            (2, "A", "B", at("2015-01-20"), 5, None),
            (3, "Centre", "North", at("2015-01-20"), 5, 2.0),
        ],
    )
    assert json.loads((tmp_path / "withheld_flows.json").read_text()) == {"trips": 50}


@pytest.mark.parametrize("partitions", [1, 7])
def test_taxi_is_counted_once_across_partitions_hours_and_boroughs(
    spark, tmp_path, partitions
):
    lookup = [
        listing(1, "A"),
        listing(2, "B"),
        listing(3, "A", "North"),
        listing(4, "D", "South"),
    ]
    trips = [trip(taxi, start=1 + taxi % 2 * 2) for taxi in range(5)] * 3
    trips += [
        trip(taxi, f"2015-01-20 0{hour}:00") for taxi in range(4) for hour in range(3)
    ]
    trips += [
        trip(taxi, start=start, end=4)
        for taxi in (1, 2, 3, 4, None)
        for start in (1, 3)
    ] * 3
    inputs = TripInputs(spark, write_inputs(tmp_path, trips=trips, zone_cells=lookup))
    flows, withheld = privacy.anonymize_flows(
        inputs.reportable().repartition(partitions)
    )
    assert_rows_equal(flows, [(1, "A", "B", at("2015-01-20 12:00"), 15, 10.0)])
    assert withheld == 12 + 30


def test_trips_with_null_location_or_time_do_not_count_toward_min_taxis(
    spark, tmp_path
):
    lookup = [listing(1, "A"), listing(2, "B"), listing(3, "B", None), listing(4, None)]
    trips = [trip(taxi, end=end) for taxi in range(5) for end in (2, 3, 4)]
    trips += [trip(taxi, "2015-01-21 08:00", end=3) for taxi in range(5)]
    trips += [trip(taxi, time=None) for taxi in range(5)]
    inputs = TripInputs(spark, write_inputs(tmp_path, trips=trips, zone_cells=lookup))
    flows, withheld = privacy.anonymize_flows(
        geocoding.geocode(inputs.trips, inputs.zone_cells)
    )
    assert_rows_equal(flows, [(1, "A", "B", at("2015-01-20 12:00"), 10, 10.0)])
    assert withheld == 15


@pytest.mark.parametrize("min_taxis, released", [(0, 0), (1, 2), (2, 2), (3, 0)])
def test_min_taxis_is_configurable(spark, tmp_path, min_taxis, released):
    inputs = TripInputs(
        spark, write_inputs(tmp_path, trips=[trip(1), trip(2), trip(None, end=3)])
    )
    flows, withheld = privacy.anonymize_flows(inputs.reportable(), min_taxis)
    assert sum(flow.number_of_trips for flow in flows.collect()) == released
    assert withheld == 3 - released


def test_skewed_route_is_preaggregated_before_route_shuffle(spark, tmp_path):
    inputs = TripInputs(
        spark, write_inputs(tmp_path, trips=map(trip, [*range(500), *[0, None] * 250]))
    )
    groups = privacy._aggregate_finest_grain(
        inputs.reportable().repartition(4), 5
    ).collect()
    assert len(groups) == 4 * 5
    assert sum(group.tallied_trips or 0 for group in groups) == 1000


def test_zone_levels_share_one_shuffle(spark, odd_data, configure, monkeypatch, capsys):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    monkeypatch.setattr(privacy, "checkpoint", explain_and_checkpoint)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    flows, _ = privacy.anonymize_flows(TripInputs(spark, odd_data).reportable())
    flows.explain()
    plans = capsys.readouterr().out
    # One shuffle to aggregate trips, one by route and date, and two for borough-level taxi counts.
    assert plans.count("- Exchange ") == 4
    assert "SortMergeJoin" not in plans
    assert "distance_sum" not in plans
