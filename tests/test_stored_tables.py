"""Tests for jobs that update stored tables: on-disk state, crash recovery and idempotency."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside import filesystem
from kerbside.plans import erasure, maintenance, sql
from kerbside.plans.catalog import discover_jobs
from kerbside.plans.inputs import TripInputs
from kerbside.sinks.daily_table import DailyTripTable
from kerbside.sinks.layered import COMPACTION_LAYER_THRESHOLD, LayeredTable
from kerbside.sinks.snapshots import SnapshotTable
from tests.small_city import ERASED_IDS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    cell_number,
    read_csv_lines,
    data_files,
    make_file_lines,
    select,
    stopped_at,
    trip,
    write_inputs,
    write_table,
)


def read_taxi_ids(folder) -> set:
    columns = (
        pq.ParquetFile(file).read(["taxi_id"])["taxi_id"] for file in data_files(folder)
    )
    return {taxi for column in columns for taxi in column.to_pylist()}


@pytest.mark.parametrize(
    "job",
    [
        "geocoded_trips_table",
        "quarantine_rejected_trips",
        "erasure_list_merge",
        "erasure_report_refresh",
        "incremental_trip_load",
        "replace_resent_days",
    ],
)
def test_rerun_is_idempotent(spark, odd_data, tmp_path, job):
    discover_jobs()[job](spark, odd_data, str(tmp_path))
    rerun_result = discover_jobs()[job](spark, odd_data, str(tmp_path))
    assert_matches_sql(rerun_result, odd_data, sql.get_job_sql(job))


def test_snapshot_with_incomplete_commit_marker_is_ignored(spark, tmp_path):
    path = str(tmp_path)
    for size in (1, 2):
        SnapshotTable(spark, path).commit(spark.range(size), size=size)
    with stopped_at(filesystem, "write_json"):
        SnapshotTable(spark, path).commit(spark.range(3), size=3)
    # Simulate a commit marker truncated mid-write.
    (tmp_path / "slot_0" / "_COMMIT").write_text('{"version": 2, "no')

    table = SnapshotTable(spark, path)
    assert (table.read().count(), table.notes) == (2, {"size": 2})


def test_purge_removes_erased_rows_from_all_files_and_keeps_other_rows(
    spark, odd_data, tmp_path
):
    erasure.erasure_purge(spark, odd_data, str(tmp_path))
    assert read_taxi_ids(tmp_path).isdisjoint(ERASED_IDS)
    stored = DailyTripTable(spark, f"{tmp_path}/trips_by_date").read()
    assert_rows_equal(stored.drop("pickup_date"), select(odd_data, "FROM retained"))

    files_before = data_files(tmp_path)
    rerun_result = erasure.erasure_purge(spark, odd_data, str(tmp_path))
    assert rerun_result.filter("rows_removed > 0").isEmpty()
    assert data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "stop", ["before the days are noted", "half-way through the swap"]
)
def test_interrupted_purge_recovers_without_data_loss(spark, tmp_path, stop):
    retained = [
        trip(1),
        trip(None),
        trip(1, time=None),
        trip(1, time="2015-01-22 08:00"),
    ]
    erased = [trip(7), trip(7, time=None), trip(7, time="2015-01-21 08:00")]
    data_dir = write_inputs(tmp_path / "in", trips=retained + erased, erased_taxis=[7])
    inputs = TripInputs(spark, data_dir)
    table = DailyTripTable(spark, str(tmp_path / "table"))
    table.create(inputs.trips)

    with stopped_at(filesystem, "write_json", after="swap" in stop):
        erasure.purge_erased_taxis(table, inputs.erased_taxis)
    if "swap" in stop:
        for file in data_files(tmp_path / "table" / "pickup_date=2015-01-20"):
            file.unlink()

    erasure.purge_erased_taxis(table, inputs.erased_taxis)
    assert_rows_equal(
        table.read().drop("pickup_date"), select(data_dir, "FROM retained")
    )
    assert read_taxi_ids(tmp_path / "table") == {1, None}


@pytest.mark.parametrize(
    "hidden", [".spark-staging-1", "pickup_date=2015-01-20/_temporary/0"]
)
def test_purge_fails_if_orphan_files_may_contain_erased_trips(spark, tmp_path, hidden):
    data_dir = write_inputs(tmp_path / "in", trips=[trip(1), trip(7)], erased_taxis=[7])
    erasure.erasure_purge(spark, data_dir, str(tmp_path))
    orphan_file = tmp_path / "trips_by_date" / hidden / "part.parquet"

    write_table(orphan_file, "trips", [trip(1)])
    erasure.erasure_purge(spark, data_dir, str(tmp_path))
    write_table(orphan_file, "trips", [trip(1), trip(7)])
    with pytest.raises(erasure.IncompleteErasureError, match=hidden):
        erasure.erasure_purge(spark, data_dir, str(tmp_path))
    # Simulate a truncated Parquet file with no valid footer.
    orphan_file.write_bytes(orphan_file.read_bytes()[:-100])
    with pytest.raises(erasure.IncompleteErasureError, match=hidden):
        erasure.erasure_purge(spark, data_dir, str(tmp_path))


def test_rerun_of_killed_purge_removes_orphan_files(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", trips=[trip(1), trip(7)], erased_taxis=[7])
    with stopped_at(DailyTripTable, "_overwrite_days"):
        erasure.erasure_purge(spark, data_dir, str(tmp_path / "out"))
    # Simulate temporary files left by killed tasks.
    for folder in ("pickup_date=2015-01-20", "_staging/trips"):
        orphan_file = (
            tmp_path / "out/trips_by_date" / folder / "_temporary/0/part.parquet"
        )
        write_table(orphan_file, "trips", [trip(1)])

    new_data_dir = write_inputs(tmp_path / "later", erased_taxis=[7, 1])
    erasure.erasure_purge(spark, new_data_dir, str(tmp_path / "out"))
    assert read_taxi_ids(tmp_path / "out") == set()


def test_only_resent_date_partitions_are_overwritten(spark, tmp_path):
    initial = [trip(time=f"2015-01-{day} 08:00") for day in (20, 21, 22)]
    resent = [trip(time="2015-01-21 09:00", fare=5.0), trip(7, time="2015-01-22 09:00")]
    output_dir = str(tmp_path)
    untouched = tmp_path / "delivered_trips" / "pickup_date=2015-01-20"
    maintenance.replace_resent_days(
        spark, write_inputs(tmp_path / "1", trips=initial), output_dir
    )
    files_before = data_files(untouched)

    new_data_dir = write_inputs(tmp_path / "2", resent_trips=resent, erased_taxis=[7])
    assert_rows_equal(
        maintenance.replace_resent_days(spark, new_data_dir, output_dir),
        [(date(2015, 1, 20), "first", 1, 10.0), (date(2015, 1, 21), "resent", 1, 5.0)],
    )
    assert data_files(untouched) == files_before != []


@pytest.mark.parametrize(
    "after", [False, True], ids=["before a commit", "after a commit"]
)
def test_interrupted_load_resumes_with_uncommitted_batches(
    spark, odd_data, tmp_path, after
):
    with stopped_at(filesystem, "write_json", call=2, after=after):
        maintenance.incremental_trip_load(spark, odd_data, str(tmp_path), batches=4)
    resumed = maintenance.incremental_trip_load(
        spark, odd_data, str(tmp_path), batches=4
    )
    assert_matches_sql(resumed, odd_data, sql.get_job_sql("incremental_trip_load"))


def test_interrupted_load_resumes_with_original_batch_boundaries(
    spark, odd_data, tmp_path
):
    with stopped_at(maintenance, "load_batch", call=2):
        maintenance.incremental_trip_load(spark, odd_data, str(tmp_path), batches=3)
    resumed = maintenance.incremental_trip_load(
        spark, odd_data, str(tmp_path), batches=2
    )
    assert_matches_sql(resumed, odd_data, sql.get_job_sql("incremental_trip_load"))


def test_late_arriving_trip_updates_its_day_without_rereading_loaded_files(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path, trips=[trip()])
    output_dir = str(tmp_path / "out")
    maintenance.incremental_trip_load(spark, data_dir, output_dir)
    # Corrupt the loaded file, preserving its size and mtime, so that rereading it fails.
    loaded_file = tmp_path / "trips.parquet"
    original_stat = loaded_file.stat()
    loaded_file.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    late = trip(fare=20.0, received_at=at("2015-03-01"))
    write_table(
        tmp_path / "trips_late.parquet",
        "trips",
        [late, trip(fare=None, received_at=None)],
    )
    for _ in range(2):
        actual = maintenance.incremental_trip_load(spark, data_dir, output_dir)
        assert_rows_equal(actual, [(date(2015, 1, 20), "A", 3, 15.0, at("2015-03-01"))])


def test_overwritten_source_table_is_fully_reloaded(spark, tmp_path):
    for fares in [10.0], [10.0, 30.0], [50.0, 30.0]:
        data_dir = write_inputs(
            tmp_path / "in", trips=[trip(fare=fare) for fare in fares]
        )
        actual = maintenance.incremental_trip_load(
            spark, data_dir, str(tmp_path / "out")
        )
        expected = [(len(fares), sum(fares) / len(fares))]
        assert_rows_equal(
            actual.select("number_of_pickups", "average_total_fare"), expected
        )


def test_replayed_batch_with_different_trip_count_is_rejected(spark, tmp_path):
    summary = SnapshotTable(spark, str(tmp_path / "summary"))
    trips = TripInputs(spark, write_inputs(tmp_path, trips=[trip()])).reportable()
    maintenance.load_batch(summary, "first", trips)
    with pytest.raises(ValueError, match="loaded with 1 trips and now has 2"):
        maintenance.load_batch(summary, "first", trips.union(trips))


def test_compaction_merges_small_layers_without_rewriting_large_layer(spark, tmp_path):
    def merge(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def make_layer(num_rows):
        return spark.range(num_rows, numPartitions=1).selectExpr("id", "1L AS n")

    def open_table():
        return LayeredTable(spark, str(tmp_path), make_layer(0).schema, merge, "id")

    open_table().add(make_layer(1000))
    large_layer_files = data_files(tmp_path)
    with stopped_at(filesystem, "write_json"):
        open_table().add(make_layer(5))
    for _ in range(COMPACTION_LAYER_THRESHOLD + 1):
        open_table().add(make_layer(1))
    assert len(open_table().layers().inputFiles()) == len(large_layer_files) + 2
    assert all(file.exists() for file in large_layer_files)
    assert_rows_equal(
        open_table().read(),
        [(0, COMPACTION_LAYER_THRESHOLD + 2), *((n, 1) for n in range(1, 1000))],
    )


def test_late_batch_updates_existing_day_exactly_once(spark, tmp_path):
    summary = SnapshotTable(spark, str(tmp_path / "summary"))
    trips = TripInputs(spark, write_inputs(tmp_path, trips=[trip()])).reportable()
    was_new = [
        maintenance.load_batch(summary, name, trips)
        for name in ("first", "late", "late")
    ]
    assert was_new == [True, True, False]
    assert_rows_equal(
        summary.read().select("pickup_date", "tallied_trips"), [(date(2015, 1, 20), 2)]
    )


def test_single_week_backfill_overwrites_only_its_partition(spark, tmp_path):
    sunday = trip(time="2015-01-18 23:59:59")
    monday = trip(time="2015-01-19 00:00")
    output_dir = str(tmp_path)
    reports_dir = tmp_path / "weekly_borough_reports"
    first_dir = write_inputs(tmp_path / "1", trips=[sunday, monday])
    maintenance.backfill_weekly_reports(spark, first_dir, output_dir)
    (untouched,) = data_files(reports_dir / "week_start=2015-01-12", "csv")

    second_dir = write_inputs(tmp_path / "2", trips=[sunday, monday] * 2)
    actual = maintenance.backfill_weekly_reports(
        spark, second_dir, output_dir, week=date(2015, 1, 25)
    )
    assert_rows_equal(
        actual.select("week_start", "number_of_dropoffs"),
        [(date(2015, 1, 12), 1), (date(2015, 1, 19), 2)],
    )
    assert untouched.exists()
    assert read_csv_lines(reports_dir / "week_start=2015-01-19")[1:] == [
        "Centre,2,10.0,2.0"
    ]


def test_erasure_merge_quarantines_malformed_requests_and_keeps_existing_ids(
    spark, tmp_path
):
    lines = make_file_lines("a.csv", "id", "3", "", "my taxi")
    first_dir = write_inputs(tmp_path / "1", erased_taxis=[1], erasure_file_lines=lines)
    erasure.erasure_list_merge(spark, first_dir, str(tmp_path))

    second_dir = write_inputs(
        tmp_path / "2", erasure_file_lines=make_file_lines("b.csv", "id", "3", "4?")
    )
    for _ in range(2):
        merged = erasure.erasure_list_merge(spark, second_dir, str(tmp_path))
    assert_rows_equal(merged, [(1, None, 0), (3, "a.csv", 2)])
    quarantine = SnapshotTable(spark, f"{tmp_path}/quarantine/erasure_lines").read()
    assert_rows_equal(quarantine, [("a.csv", 4, "my taxi"), ("b.csv", 3, "4?")])


def test_erased_taxi_stays_excluded_after_its_request_file_is_removed(spark, tmp_path):
    trips = [trip(taxi, fare=10.0 * taxi) for taxi in (1, 2, 3)]
    for taxi in ("1", "2"):
        lines = make_file_lines(f"{taxi}.csv", "id", taxi)
        data_dir = write_inputs(tmp_path / taxi, trips=trips, erasure_file_lines=lines)
        report = erasure.erasure_report_refresh(spark, data_dir, str(tmp_path))
    assert_rows_equal(report, [("B", 2, 1, 30.0, 2.0)])


def test_zone_upsert_merges_into_stored_lookup_and_quarantines_invalid_lines(
    spark, tmp_path
):
    deliveries = {
        "1.csv": [f"{cell_number(1)},Renamed,Centre", "5,No borough"],
        "2.csv": ["5,New,Isle"],
    }
    for name, lines in deliveries.items():
        data_dir = write_inputs(
            tmp_path / name, zone_file_lines=make_file_lines(name, "header", *lines)
        )
        lookup = maintenance.zone_lookup_upsert(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        lookup.select("zone"), [("Renamed",), ("B",), ("C",), ("D",), ("New",)]
    )
    quarantine = SnapshotTable(spark, f"{tmp_path}/quarantine/zone_lines").read()
    assert_rows_equal(quarantine, [("1.csv", 3, "5,No borough")])
