"""Tests that models beat their baselines on the holdout set without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from kerbside.plans import predictions
from kerbside.sources.schemas import DROPOFF_CELL, DROPOFF_TIME, PICKUP_TIME
from tests import small_city
from tests.support import assert_rows_equal, at, cell, select, trip, write_inputs

HOLDOUT_START = at("2015-02-08")
HOLDOUT_PREDICATE = "tpep_pickup_datetime >= TIMESTAMP '2015-02-08'"
TRIP_DURATIONS_SQL = """
    SELECT taxi_id, tpep_pickup_datetime, trip_distance,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes
    FROM capped WHERE minutes BETWEEN 1 AND 180"""


def write_inputs_with_modified_holdout(data_dir, transform) -> str:
    """Write the ``small_city`` inputs, flat-mapping ``transform`` over the holdout trips."""
    tables, trips = small_city.tables(), []
    for row in tables["trips"]:
        trips += (
            transform(row)
            if row[PICKUP_TIME] and row[PICKUP_TIME] >= HOLDOUT_START
            else [row]
        )
    return write_inputs(data_dir, **tables | {"trips": trips})


def test_duration_model_scores_every_holdout_trip_with_valid_duration(spark, any_data):
    rows = predictions.trip_duration_model(spark, any_data).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        select(any_data, f"{TRIP_DURATIONS_SQL} AND {HOLDOUT_PREDICATE}"),
    )
    assert all(0 <= row.predicted_minutes < math.inf for row in rows)


def test_duration_model_beats_linear_baseline(spark, sample_data):
    training_rows = select(
        sample_data, f"{TRIP_DURATIONS_SQL} AND NOT {HOLDOUT_PREDICATE}"
    )
    coefficients = np.polyfit(*np.array([row[2:] for row in training_rows]).T, deg=1)
    rows = predictions.trip_duration_model(spark, sample_data).collect()
    miles, actual, predicted = np.array([row[2:] for row in rows]).T
    assert (
        np.abs(predicted - actual).mean()
        < np.abs(np.polyval(coefficients, miles) - actual).mean()
    )


def test_duration_model_has_no_holdout_leakage(spark, tmp_path):
    def predict_with_duration(minutes):
        def override_outcome(row):
            dropoff = row[PICKUP_TIME] + timedelta(minutes=minutes)
            return [row | {DROPOFF_TIME: dropoff, "fare_amount": float(minutes)}]

        data_dir = write_inputs_with_modified_holdout(
            tmp_path / str(minutes), override_outcome
        )
        return (
            predictions.trip_duration_model(spark, data_dir)
            .drop("actual_minutes")
            .collect()
        )

    assert_rows_equal(predict_with_duration(5), predict_with_duration(170))


@pytest.mark.parametrize(
    "training", [[], [trip()], [trip()] * 50], ids=["none", "one", "copies"]
)
def test_predicted_durations_stay_in_range_with_minimal_training_data(
    spark, tmp_path, training
):
    holdout = [
        trip(time="2015-02-09 03:00", miles=miles, end=None)
        for miles in (0.01, 2.0, 65.0)
    ]
    data_dir = write_inputs(tmp_path, trips=training + holdout)
    rows = predictions.trip_duration_model(spark, data_dir).collect()
    assert [1 <= row.predicted_minutes <= 180 for row in rows] == [True] * 3


def test_forecast_covers_every_hour_of_every_known_zone(spark, any_data):
    zones = select(
        any_data,
        f"SELECT DISTINCT pickup_zone FROM reportable WHERE NOT {HOLDOUT_PREDICATE}",
    )
    hourly_sql = (
        "SELECT pickup_zone, date_trunc('hour', tpep_pickup_datetime) FROM reportable"
    )
    actual_pickups = Counter(select(any_data, hourly_sql))
    hours = [HOLDOUT_START + timedelta(hours=offset) for offset in range(168)]

    rows = predictions.zone_demand_forecast(spark, any_data).collect()
    expected = [
        (zone, hour, actual_pickups[zone, hour]) for (zone,) in zones for hour in hours
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_pickups < math.inf for row in rows)


def test_forecast_beats_zone_hour_mean_baseline(spark, sample_data):
    training_sql = f"SELECT pickup_zone, hour_of_day::INTEGER FROM reportable WHERE NOT {HOLDOUT_PREDICATE}"
    training_counts = Counter(select(sample_data, training_sql))
    rows = predictions.zone_demand_forecast(spark, sample_data).collect()
    model_sse = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    baseline_sse = sum(
        (training_counts[zone, start.hour] / 24 - actual) ** 2
        for zone, start, actual, _ in rows
    )
    assert model_sse < baseline_sse


def test_forecast_trains_on_all_trips_in_demand_spike(spark, tmp_path):
    hourly_trips = [
        trip(time=HOLDOUT_START - timedelta(hours=lag)) for lag in range(1, 21 * 24 + 1)
    ]
    data_dir = write_inputs(
        tmp_path, trips=hourly_trips + [trip(time="2015-01-20 09:30")] * 210
    )
    rows = predictions.zone_demand_forecast(spark, data_dir).collect()
    assert sum(row.forecast_pickups for row in rows) == pytest.approx(
        (21 * 24 + 210) / 3
    )


def test_forecast_has_no_holdout_leakage(spark, odd_data, tmp_path):
    tripled_holdout_dir = write_inputs_with_modified_holdout(
        tmp_path, lambda row: [row] * 3
    )
    forecasts = [
        predictions.zone_demand_forecast(spark, data_dir)
        .drop("actual_pickups")
        .collect()
        for data_dir in (odd_data, tripled_holdout_dir)
    ]
    assert_rows_equal(*forecasts)


def test_every_zone_and_hour_gets_five_ranked_destinations(spark, any_data):
    holdout_keys = select(
        any_data,
        f"SELECT pickup_zone, hour_of_day FROM reportable WHERE {HOLDOUT_PREDICATE}",
    )
    training_zones = set(
        select(
            any_data,
            f"SELECT dropoff_zone FROM reportable WHERE NOT {HOLDOUT_PREDICATE}",
        )
    )
    rankings = defaultdict(list)
    for zone, hour, *ranking in predictions.dropoff_zone_prediction(
        spark, any_data
    ).collect():
        rankings[zone, hour].append(ranking)

    assert rankings.keys() == set(holdout_keys)
    for ranking in rankings.values():
        ranks, zones, probabilities = zip(*sorted(ranking))
        assert ranks == (1, 2, 3, 4, 5)
        assert len({(zone,) for zone in zones} & training_zones) == 5
        assert list(probabilities) == sorted(probabilities, reverse=True)
        assert probabilities[-1] >= 0
        assert sum(probabilities) <= 1


def test_dropoff_prediction_beats_popularity_baseline(spark, sample_data):
    trips_sql = "SELECT pickup_zone, hour_of_day, dropoff_zone FROM reportable WHERE"
    training_counts = Counter(
        row[2] for row in select(sample_data, f"{trips_sql} NOT {HOLDOUT_PREDICATE}")
    )
    top_zones = {zone for zone, _ in training_counts.most_common(5)}
    result_df = predictions.dropoff_zone_prediction(spark, sample_data)
    predicted = set(
        result_df.select("pickup_zone", "hour_of_day", "dropoff_zone").collect()
    )

    holdout = select(sample_data, f"{trips_sql} {HOLDOUT_PREDICATE}")
    assert sum(row in predicted for row in holdout) > sum(
        row[2] in top_zones for row in holdout
    )


def test_dropoff_prediction_has_no_holdout_leakage(spark, tmp_path):
    def predict_with_dropoff(cell_id):
        data_dir = write_inputs_with_modified_holdout(
            tmp_path / cell_id, lambda row: [row | {DROPOFF_CELL: cell_id}]
        )
        return predictions.dropoff_zone_prediction(spark, data_dir).collect()

    assert_rows_equal(predict_with_dropoff(cell(1)), predict_with_dropoff(cell(9)))


def test_unseen_pickup_zone_falls_back_to_global_dropoff_distribution(spark, tmp_path):
    trips = [
        trip(end=2),
        trip(end=2),
        trip(end=3),
        trip(start=4, end=1, time="2015-02-09 03:00"),
    ]
    result_df = predictions.dropoff_zone_prediction(
        spark, write_inputs(tmp_path, trips=trips)
    )
    assert_rows_equal(
        result_df, [("D", "03", 1, "B", 2 / 3), ("D", "03", 2, "C", 1 / 3)]
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, any_data):
    counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in select(
        any_data, "SELECT pickup_zone, hour_of_day::INTEGER FROM reportable"
    ):
        counts[zone][hour] += 1
    profiles = {
        zone: pickups / pickups.sum()
        for zone, pickups in counts.items()
        if pickups.sum() >= 24
    }
    rows = predictions.zone_profile_clusters(spark, any_data).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [(zone, int(counts[zone].sum())) for zone in profiles],
    )
    centroids = {
        cluster: np.mean(
            [profiles[row.zone] for row in rows if row.cluster == cluster], axis=0
        )
        for cluster in {row.cluster for row in rows}
    }
    assert sorted(centroids) == list(range(min(len(profiles), 4)))
    for zone, _, cluster, distance in rows:
        distances = {
            label: math.dist(profiles[zone], centroids[label]) for label in centroids
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-6)
        assert distance <= min(distances.values()) + 1e-6


@pytest.mark.parametrize("hours", [(8, 8, 8, 8), (8, 8, 23, 23)])
def test_zones_with_same_hourly_profile_share_a_cluster(spark, tmp_path, hours):
    trips = [
        trip(start=n, time=f"2015-01-20 {hour:02}:00")
        for n, hour in enumerate(hours, 1)
    ]
    data_dir = write_inputs(tmp_path, trips=trips * 24)
    rows = sorted(predictions.zone_profile_clusters(spark, data_dir).collect())
    clusters = [row.cluster for row in rows]
    assert len(set(zip(hours, clusters))) == len(set(clusters)) == len(set(hours))
    assert [row.distance_to_centre for row in rows] == [0] * 4


def test_every_retained_taxi_is_ranked_by_its_anomaly_score(spark, any_data):
    rows = predictions.meter_anomaly_scores(spark, any_data).collect()
    trip_counts_sql = (
        "SELECT taxi_id, count(*) FROM retained WHERE taxi_id IS NOT NULL GROUP BY 1"
    )
    assert_rows_equal(
        [(row.taxi_id, row.number_of_trips) for row in rows],
        select(any_data, trip_counts_sql),
    )
    for row in rows:
        assert row.rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in rows
        )


def test_flags_exactly_the_meters_with_injected_faults(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic faults, keyed by the symptom each one should be reported as.
    faults = {
        "wild_fares": lambda defaults: {
            "fare": defaults["fare"] * rng.choice([1, 100])
        },
        "high_fares": lambda defaults: {"fare": defaults["fare"] * 1.2},
        "wild_distances": lambda defaults: {
            "miles": rng.choice([defaults["miles"], 0.0])
        },
        "long_distances": lambda defaults: {
            name: defaults[name] * 1.25 for name in defaults
        },
        "wrong_clock": lambda defaults: {"minutes": -defaults["minutes"]},
        "lost_position": lambda defaults: {"end": rng.choice([2, "0"])},
    }
    fault_by_taxi = dict(enumerate(faults))

    def make_trip(taxi):
        miles = rng.gauss(3, 0.2)
        defaults = {
            "miles": miles,
            "fare": miles * rng.gauss(3, 0.1),
            "minutes": miles * 4,
        }
        return trip(
            taxi,
            **defaults
            | (faults[fault_by_taxi[taxi]](defaults) if taxi in fault_by_taxi else {}),
        )

    data_dir = write_inputs(
        tmp_path, trips=[make_trip(taxi) for taxi in range(100) for _ in range(60)]
    )
    suspects_df = predictions.meter_anomaly_scores(spark, data_dir).filter("is_suspect")
    assert_rows_equal(
        suspects_df.select("taxi_id", "main_symptom"), fault_by_taxi.items()
    )


def test_taxi_charging_correct_tariff_in_slow_traffic_is_not_flagged(spark, tmp_path):
    rng = random.Random(5)

    def make_trip(taxi):
        miles = rng.gauss(3, 0.2)
        minutes = miles * rng.gauss(7 if taxi < 10 else 4, 0.8)
        return trip(
            taxi, miles=miles, minutes=minutes, fare=3 + 2 * miles + 0.3 * minutes
        )

    data_dir = write_inputs(
        tmp_path, trips=[make_trip(taxi) for taxi in range(40) for _ in range(100)]
    )
    assert (
        predictions.meter_anomaly_scores(spark, data_dir).filter("is_suspect").isEmpty()
    )


@pytest.mark.parametrize("spread", [0, 40], ids=["one long route", "many long routes"])
def test_taxi_overcharging_only_on_rare_trips_ranks_first(spark, tmp_path, spread):
    rng = random.Random(7)

    def make_trip(taxi, miles, markup=1, end=2):
        fare = miles * rng.gauss(3, 0.1) * markup
        return trip(
            taxi, miles=miles, minutes=miles * rng.gauss(4, 0.3), fare=fare, end=end
        )

    normal_trips = [
        make_trip(taxi, rng.gauss(3, 0.2)) for taxi in range(1, 50) for _ in range(60)
    ]
    overcharged_trips = [
        make_trip(0, 20 + spread * rng.random(), markup=100, end=4) for _ in range(60)
    ]
    data_dir = write_inputs(tmp_path, trips=normal_trips + overcharged_trips)
    (suspect,) = (
        predictions.meter_anomaly_scores(spark, data_dir).filter("is_suspect").collect()
    )
    assert (suspect.taxi_id, suspect.rank, suspect.wild_fares_rate) == (0, 1, 1.0)


def test_small_deviation_is_not_flagged_despite_large_sample_size(spark, tmp_path):
    def make_trips(taxi, count, invalid_per_50):
        return [
            trip(taxi, end="0" if n % 50 < invalid_per_50 else 2) for n in range(count)
        ]

    fleet_trips = [row for taxi in range(1, 201) for row in make_trips(taxi, 150, 5)]
    data_dir = write_inputs(tmp_path, trips=fleet_trips + make_trips(0, 30_000, 6))
    top_row = predictions.meter_anomaly_scores(spark, data_dir).first()
    assert (top_row.taxi_id, top_row.is_suspect) == (0, False)
